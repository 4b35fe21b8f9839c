"""Corpus jobs of (spark, tables_dir): read the tables and apply the operators to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.llm import decontaminate, exact_dedup, language, line_templates, quality, repeats, segmentations, sharding, simhash, warc
from signlake.llm import token_counts as tokens
from signlake.llm.common import held_out, read, tokenizer_file

SHARDS = 40
VOCABULARY = "piece_bpe_32k.model"

#: The same result as ``exact_copies`` where ids are unique.
EXACT_COPIES_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, also with other numbers, names or units."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("_doc", "_text")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 with nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines to drop from documents because their template recurs in other documents."""
    return line_templates.recurring_lines(read(spark, tables_dir, "documents")).drop("_doc", "_text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.mark_copies(read(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    return warc.archive_round_trip(read(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, by rules learnt from the labelled ones that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, read(spark, tables_dir, "labels")))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many unigram pieces every document has."""
    return tokens.token_counts(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, VOCABULARY))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a network learnt from those that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    found = language.predict_languages(docs, language.train_language_model(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def sampled_segmentations(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document, with their inclusion scores."""
    return segmentations.encode_samples(read(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, VOCABULARY))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without the 100-byte strings that occur earlier."""
    removed = lambda r: r["length"]
    return repeats.remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(F.transform("removed", removed), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
