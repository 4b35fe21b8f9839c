"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from array import array
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.session import fresh_subdir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back.

    This cuts the lineage: later stages and lost executors start from the
    files, not from the input. It also lets a join see both sides as plain
    shuffles, which is what lets Spark split a skewed key."""
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Two columns that tell a table's rows apart: ``_doc`` is the id, or a
    hash of the text where the id is null, and ``_text`` a hash of the text."""
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return [F.coalesce(F.col(id_col).cast("long"), text).alias("_doc"), text.alias("_text")]


def with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The whole row packed into ``_row``, so that none of its columns can
    clash with working columns, beside its key."""
    return docs.select(F.struct("*").alias("_row"), *document_key(id_col, text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where the
    body uses it inside the lambda of another array function."""
    return F.transform(F.array(value), body)[0]


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file's path; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_blocks(texts: list[str], max_chars: int):
    """Ranges (start, end) of consecutive texts that hold at most
    ``max_chars`` characters together, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Numbering(dict):
    """Numbers the keys it is asked for from zero, in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start..start+count of every range, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``counts`` values."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def number_words(texts: list[str], split, numbers: Numbering) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word of each text in turn, and how many words each text has."""
    flat, counts = array("q"), []
    for text in texts:
        words = split(text)
        flat.extend(map(numbers.__getitem__, words))
        counts.append(len(words))
    return np.frombuffer(flat, np.int64), np.array(counts, np.int64)


class WordMemory:
    """Computes a row of values for each distinct word only once, until it holds ``most`` words."""

    def __init__(self, compute, most: int = 1_000_000):
        self.compute, self.most, self.numbers, self.values = compute, most, Numbering(), None

    def __call__(self, texts: list[str], split) -> tuple[np.ndarray, np.ndarray]:
        """The values of the texts' words in turn, and how many words each text has."""
        if len(self.numbers) > self.most:
            self.numbers, self.values = Numbering(), None
        known = len(self.numbers)
        words, counts = number_words(texts, split, self.numbers)
        new = self.compute(list(islice(self.numbers, known, None)))
        self.values = new if self.values is None else np.concatenate((self.values, new))
        return self.values[words], counts
