"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signlake.llm import decontaminate, line_templates, quality, segmentations, simhash
from signlake.llm.common import read, stored, tokenizer_file
from signlake.llm.queries import VOCABULARY


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels reject."""
    return quality.keep_good(docs, quality.train_quality_model(docs, read(spark, tables_dir, "labels")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that recur in other documents out of all but the first."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts as sampled SentencePiece segmentations."""
    return segmentations.encode_samples(docs, tokenizer_file(None, VOCABULARY), block_chars=250_000, most_words=50_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
