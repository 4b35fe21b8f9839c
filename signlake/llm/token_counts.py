"""Count a text's unigram pieces without building the pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import WordMemory, in_blocks, sums
from signlake.llm.unigram import UNIT, Automaton, lattices, load_vocabulary


def token_counts(docs: DataFrame, vocabulary_path: str, by_rank: bool = True, id_col: str = "doc_id",
                 text_col: str = "text", block_chars: int = 500_000) -> DataFrame:
    """How many pieces the best unigram segmentation of every whole text has.

    An Aho-Corasick automaton finds all vocabulary pieces in the distinct words
    of a block of texts; dynamic programming then carries only the best score
    and its piece count. Ties go as in the SentencePiece library, and unknown
    characters count as their UTF-8 bytes. ``vocabulary_path`` is read by the
    driver and travels with the tasks.

    Returns doc_id, n_chars, n_tokens, log_prob per row; null and empty texts
    have 0 tokens."""
    vocabulary = load_vocabulary(vocabulary_path, by_rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(vocabulary)
        memory = WordMemory(lambda words: np.concatenate(
            [np.empty((0, 2), np.int64), *(part.best() for part in lattices(vocabulary, automaton, words))]))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in in_blocks(texts, block_chars):
                values, counts = memory(texts[a:b], vocabulary.words)
                score, tokens = (sums(column, counts) for column in values.T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(list(map(len, texts[a:b])), pa.int64()), pa.array(tokens), pa.array(score / UNIT)],
                    ["doc_id", "n_chars", "n_tokens", "log_prob"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_chars long, n_tokens long, log_prob double")
