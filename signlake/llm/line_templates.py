"""Drop lines and passages that recur across documents, in DataFrame functions only."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import let, stored, with_key

#: A line is compared by this many consecutive runs of its tokens.
PARTS = 10
#: Between two sentences; the space belongs to the one before.
BETWEEN = r"(?<=[.!?] |[。！？])"


def _tokens(line: Column) -> Column:
    """A line's tokens; every run of digits in them is a variable field."""
    return F.array_remove(F.split(F.regexp_replace(line, r"\d+", "0"), " "), "")


def _leaf_and_parts(line: Column, leading: int, may_differ: int) -> Column:
    """The leaf a line falls in (token count and leading tokens), a hash of each
    tenth of its tokens, and how many of those may differ in a line alike.

    A line of fewer tokens than runs leaves some runs empty and shares its
    leading ones with the whole leaf, so only the tokens after those count."""
    def describe(tokens: Column) -> Column:
        n = F.size(tokens)
        edge = lambda k: F.floor(n * k / PARTS).cast("int")
        parts = [F.hash(F.slice(tokens, edge(k) + 1, edge(k + 1) - edge(k))) for k in range(PARTS)]
        short = F.floor(F.greatest(n - leading, F.lit(0)) * may_differ / PARTS).cast("int")
        return F.struct(n.alias("n"), F.xxhash64(n, F.slice(tokens, 1, leading)).alias("leaf"), F.array(*parts).alias("parts"),
                        F.when(n < PARTS, short).otherwise(may_differ).alias("may_differ"))
    return let(_tokens(line), describe)


def _keys(most: int) -> Column:
    """A hash for each way to leave out ``may_differ`` runs of a line: lines of
    a leaf are alike exactly if they have one in common."""
    def keys(runs: Column) -> Column:
        without = lambda out: reduce(Column.bitwiseXOR, [runs[k] for k in out], runs[PARTS])
        return F.array(*[F.array(*map(without, combinations(range(PARTS), n))) for n in range(most + 1)])[F.col("may_differ")]
    runs = F.transform("parts", lambda part, k: F.xxhash64(k, part))
    return let(let(runs, lambda r: F.concat(r, F.array(F.aggregate(r, F.col("leaf"), Column.bitwiseXOR)))), keys)


def _lines(keyed: DataFrame, text: str, doc_id: str) -> DataFrame:
    """One row per line. The lines are split off first, so that none carries its whole text;
    an outer explode doesn't split again to find rows without lines, which come out as null."""
    split = keyed.select("_doc", "_text", F.col(doc_id).alias("doc_id"), F.split(text, "\n").alias("lines"))
    return split.select("_doc", "_text", "doc_id", F.posexplode_outer("lines").alias("line_no", "line"))


def _passages(line: Column, min_chars: int) -> Column:
    """For each sentence the shortest run of whole sentences from it on that has ``min_chars`` characters.

    The last sentences of a line have none, and are one empty text. Numbers are
    variable fields. A line break, which doesn't count as a character, is put after
    each sentence, so that the pattern needs to look for that one sign only."""
    for end in ".!?":
        line = F.replace(line, F.lit(f"{end} "), F.lit(f"{end}\n "))
    for end in "。！？":
        line = F.replace(line, F.lit(end), F.lit(f"{end}\n"))
    run = rf"(?:[^\n]\n?+){{{min_chars - 1}}}+[^\n]++(?:(?<![.!?])\n)?+"
    sentence = r"[^\n]*+\n?+(?:(?<=[.!?]\n) )?+"
    return F.regexp_extract_all(F.regexp_replace(line, r"\d+", "0"), F.lit(rf"(?s)(?=({run})){sentence}|.+"), F.lit(1))


def _recurring_passages(keyed: DataFrame, text: str, dropped: DataFrame, min_chars: int) -> DataFrame:
    """The runs of sentences to drop from lines that stay: those that an earlier document has, too."""
    # The copy that stays must be in a line that stays.
    left = (_lines(keyed, text, "doc_id").where(F.length("line") >= min_chars)
            .join(dropped.select("_doc", "_text", "line_no"), ["_doc", "_text", "line_no"], "left_anti"))
    runs = stored(left.select("_doc", "_text", "doc_id", "line_no", F.posexplode_outer(_passages(F.col("line"), min_chars)).alias("sentence_no", "passage"))
                  .where("passage <> ''")
                  .select("_doc", "_text", "doc_id", "line_no", "sentence_no", F.xxhash64(F.replace("passage", F.lit("\n"), F.lit(""))).alias("run"),
                          F.size(F.split("passage", "\n")).alias("sentences")), "passages")
    homes = stored(runs.groupBy("run").agg(F.min("_doc").alias("home"), F.max("_doc").alias("b")).where("home < b").select("run", "home"), "passage-homes")
    return (runs.join(homes, "run").where(F.col("_doc") != F.col("home"))
            .select("_doc", "_text", "doc_id", "line_no", F.col("run").alias("template"), F.col("sentence_no").alias("first"),
                    (F.col("sentence_no") + F.col("sentences") - 1).alias("last")))


def _recurring(docs: DataFrame, id_col: str, text_col: str, min_tokens: int = 5, leading: int = 3, min_alike: int = 8,
               min_passage: int = 100) -> tuple[DataFrame, DataFrame]:
    """The whole lines to drop, and the runs of sentences (``first`` to ``last``) to drop from other lines."""
    keyed = with_key(docs, id_col, text_col)
    lines = stored(
        _lines(keyed, f"_row.{text_col}", f"_row.{id_col}")
        # Exploded, a line is described once; a filter on a plain column would describe it again.
        .select("_doc", "_text", "doc_id", "line_no", F.inline_outer(F.array(_leaf_and_parts(F.col("line"), leading, PARTS - min_alike))))
        .where(F.col("n") >= min_tokens)
        .select("_doc", "_text", "doc_id", "line_no", "leaf", "parts", "may_differ",
                F.xxhash64("leaf", "parts").alias("variant")), "lines")

    # Equal lines first, so that a line repeated in a third of all documents is one row from here on.
    variants = stored(lines.groupBy("variant").agg(
        *[F.first(c).alias(c) for c in ("leaf", "parts", "may_differ")],
        F.min("_doc").alias("first_doc"), F.max("_doc").alias("last_doc")), "line-variants")
    leaves = stored(variants.groupBy("leaf").agg(F.min("first_doc").alias("a"), F.max("last_doc").alias("b"))
                    .where("a < b").select("leaf"), "line-leaves")
    member = stored(variants.join(leaves, "leaf").select(
        "variant", "first_doc", "last_doc", F.explode(_keys(PARTS - min_alike)).alias("key")), "line-keys")
    templates = stored(member.groupBy("key").agg(
        F.min(F.struct("first_doc", "variant")).alias("home"), F.max("last_doc").alias("b"))
        .where("home.first_doc < b").select("key", "home"), "line-templates")
    recurring = stored(member.join(templates, "key").groupBy("variant").agg(F.min("home").alias("home")), "recurring-lines")
    whole = stored(lines.select("_doc", "_text", "doc_id", "line_no", "variant").join(recurring, "variant")
                   .where(F.col("_doc") != F.col("home.first_doc"))
                   .select("_doc", "_text", "doc_id", "line_no", F.lit(None).cast("int").alias("sentence_no"),
                           F.col("home.variant").alias("template")), "whole-lines")
    texts = keyed.select("_doc", "_text", F.col(f"_row.{id_col}").alias("doc_id"), F.col(f"_row.{text_col}").alias("text"))
    return whole, _recurring_passages(texts, "text", whole, min_passage)


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_tokens: int = 5, leading: int = 3, min_alike: int = 8,
                    min_passage: int = 100) -> DataFrame:
    """Find the lines and sentences to drop: later occurrences of what recurs across documents.

    Lines go down a tree of fixed depth: first by token count, then by their
    first ``leading`` tokens, numbers being variable fields already. Two lines
    of a leaf have one template if at least ``min_alike`` of the ten runs of
    their tokens are the same, the others being variable fields; a leaf holds
    any number of templates. Lines of under ten tokens must agree in the same
    share of the tokens after the leading ones. A line stays in the document
    with the smallest id among those with a line alike, and is dropped from
    the others. Lines under ``min_tokens`` tokens stay.

    Within the lines that stay, runs of whole sentences of ``min_passage``
    characters or more that an earlier document has, too, are dropped, whatever
    stands around them. Single short sentences stay, and so do the broken
    sentences at a passage's edges and the last whole ones if they are shorter
    than that together.

    Returns _doc, _text (the key of ``with_key``), doc_id, line_no (from 0),
    sentence_no (from 0, null for a whole line), template. Rows that share an id count as one document. Null and empty texts
    have no such lines.
    """
    whole, passages = _recurring(docs, id_col, text_col, min_tokens, leading, min_alike, min_passage)
    sentences = passages.select("_doc", "_text", "doc_id", "line_no", "template", F.explode(F.sequence("first", "last")).alias("sentence_no"))
    return whole.unionByName(sentences.groupBy("_doc", "_text", "doc_id", "line_no", "sentence_no").agg(F.min("template").alias("template")))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents, every column and row kept, without their recurring lines and passages.

    A text of which nothing is left becomes empty; null texts stay null."""
    whole, passages = _recurring(docs, id_col, text_col, **rules)
    spans = whole.select("_doc", "_text", "line_no", F.lit(-1).alias("first"), F.lit(-1).alias("last")).unionByName(
        passages.select("_doc", "_text", "line_no", "first", "last"))
    dropped = stored(spans.groupBy("_doc", "_text").agg(F.collect_set(F.struct("line_no", "first", "last")).alias("_drop")), "dropped-lines")

    def rest(line: Column, i: Column) -> Column:
        def without(here: Column) -> Column:
            sentences = F.filter(F.split(line, BETWEEN), lambda _, k: ~F.exists(here, lambda d: k.between(d["first"], d["last"])))
            return (F.when(F.size(here) == 0, line).when(F.exists(here, lambda d: d["first"] < 0), None)
                    .otherwise(F.nullif(F.array_join(sentences, ""), F.lit(""))))
        return let(F.filter("_drop", lambda d: d["line_no"] == i), without)
    kept = F.array_join(F.transform(F.split(f"_row.{text_col}", "\n"), rest), "\n")
    text = F.when(F.col("_drop").isNull(), F.col(f"_row.{text_col}")).otherwise(kept)
    joined = with_key(docs, id_col, text_col).join(dropped, ["_doc", "_text"], "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns])
