"""Find and collapse passages that repeat one phrase over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are the same) that no neighbouring word extends. Runs are searched at dyadic
scales: for periods from B to 2B-1, B being a power of two, the words are cut
into blocks of B. A run of at least three periods holds two whole blocks or more
that occur again one period later. One number-theoretic transform per block
gives, for every shift, the sum of squared differences between the block and the
text after it; a sum of zero is an occurrence, and its distance a candidate
period, which is then checked and extended word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import Numbering, in_blocks

#: A prime just above 15 * 2**27, and a generator of its multiplicative group: transforms of up to 2**27 numbers.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Numbers that go through one transform call; bounds its memory for blocks of any size below that.
AT_ONCE = 1 << 18


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)))
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    prime, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        a, b = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        rows = np.stack(((a + b) % prime, (a + prime - b) * _roots(half, False) % prime), axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    prime, half, width = np.uint64(PRIME), 1, rows.shape[1]
    while half < width:
        a, b = np.moveaxis(rows.reshape(len(rows), -1, 2, half), 2, 0)
        b = b * _roots(half, True) % prime
        rows = np.stack(((a + b) % prime, (a + prime - b) % prime), axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(width, -1, PRIME)) % prime


def later_occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where the blocks words[start:start+size] occur again ``size`` to
    2 * size - 1 words later, as (block's index in starts, distance).

    The sums are taken modulo a prime, so that in rare cases a reported place may differ."""
    prime, width = np.uint64(PRIME), 2 * size
    padded = np.append(words, words.max() + 1).astype(np.uint64)  # what follows the text matches no word
    found = []
    step = max(1, AT_ONCE // width)
    for low in range(0, len(starts), step):
        first = starts[low:low + step, None]
        blocks = padded[first + np.arange(size)]
        after = padded[np.minimum(first + size + np.arange(width), len(words))]
        reverse = np.zeros_like(after)
        reverse[:, -np.arange(size)] = blocks
        products = inverse_transform(transform(after) * transform(reverse) % prime)[:, :size]
        squares = np.cumsum(np.pad(after * after % prime, ((0, 0), (1, 0))), axis=1)
        own = (blocks * blocks % prime).sum(axis=1, keepdims=True)
        differences = (squares[:, size:width] - squares[:, :size] + own + 2 * (prime - products)) % prime
        block, shift = np.nonzero(differences == 0)
        found.append((block + low, shift + size))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _nearest_equal(words: np.ndarray) -> np.ndarray:
    """How far the nearest equal word is from each word; more than the length if there is none."""
    order = np.argsort(words, kind="stable")
    gaps = np.where(np.diff(words[order]) == 0, np.diff(order), len(words) + 1)
    nearest = np.empty(len(words), np.int64)
    nearest[order] = np.minimum(np.append(gaps, len(words) + 1), np.insert(gaps, 0, len(words) + 1))
    return nearest


class _Known:
    """The runs found so far; tells which stretches lie inside one of them."""

    def __init__(self):
        self.runs = np.zeros((0, 3), np.int64)

    def add(self, runs: list[tuple[int, int, int]]) -> None:
        self.runs = np.concatenate((self.runs, np.array(runs, np.int64).reshape(-1, 3)))
        self.runs = self.runs[np.lexsort((self.runs[:, 2], self.runs[:, 0]))]

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return np.zeros(len(starts), bool)
        furthest = np.maximum.accumulate(self.runs[:, 0] + self.runs[:, 1])
        before = np.searchsorted(self.runs[:, 0], starts, "right")
        return (before > 0) & (furthest[before - 1] >= ends)


def _in_a_row(blocks: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and number of members of each group of neighbouring blocks with one distance; both inputs sorted by distance, block."""
    new = np.flatnonzero((np.diff(distances, prepend=-1) != 0) | (np.diff(blocks, prepend=-2) != 1))
    return new, np.diff(np.append(new, len(blocks)))


def find_runs(words: np.ndarray, min_length: int = 6, min_repeats: int = 4, longest_run: int | None = None) -> np.ndarray:
    """All runs of at least ``min_length`` words and ``min_repeats`` (three or more)
    periods, as rows (start, length, period) by start, then period.

    ``words`` holds a number for each word, equal for equal words. No run may be
    longer than ``longest_run``, if given; longer periods are then left out of the search."""
    known, size, count = _Known(), 1, len(words)
    longest_run = count if longest_run is None else longest_run
    nearest = _nearest_equal(words)
    while longest_run >= max(min_length, min_repeats * size):
        # Every word of a run has its like one period away, so blocks with another word can't be in one.
        live = (nearest[:count // size * size] < 2 * size).reshape(-1, size).all(axis=1)
        beside = np.append(live[1:], False) | np.insert(live[:-1], 0, False)
        candidates = np.flatnonzero(live & beside)
        which, distances = later_occurrences(words, candidates * size, size)
        blocks = candidates[which]
        # Within a run of a smaller period, every further occurrence is a multiple of that period.
        new = ~known.cover(blocks * size, (blocks + 1) * size + distances)
        blocks, distances = blocks[new], distances[new]
        order = np.lexsort((blocks, distances))
        blocks, distances = blocks[order], distances[order]

        first, members = _in_a_row(blocks, distances)
        longest = members * size + 2 * (size - 1) + distances[first]
        enough = np.repeat(longest >= np.maximum(min_length, min_repeats * distances[first]), members)
        blocks, distances = blocks[enough], distances[enough]
        same = np.array([np.array_equal(words[b * size:(b + 1) * size], words[b * size + d:(b + 1) * size + d])
                         for b, d in zip(blocks.tolist(), distances.tolist())], bool)
        blocks, distances = blocks[same], distances[same]

        runs = []
        first, members = _in_a_row(blocks, distances)
        for block, number, period in zip(blocks[first].tolist(), members.tolist(), distances[first].tolist()):
            start, end = block * size, (block + number) * size
            low, high = max(0, start - size), min(count - period, end + size)
            before = np.flatnonzero(words[low:start] != words[low + period:start + period])
            after = np.flatnonzero(words[end:high] != words[end + period:high + period])
            start = low + int(before[-1]) + 1 if len(before) else low
            end = end + int(after[0]) if len(after) else high
            if end + period - start >= max(min_length, min_repeats * period):
                runs.append((start, end + period - start, period))
        known.add(runs)
        size *= 2
    return known.runs


def runs_of_texts(texts: list[list[str]], min_length: int, min_repeats: int) -> list[np.ndarray]:
    """The runs of each of several texts, given as words; they are searched together,
    with a number between two texts that no word has."""
    numbers = Numbering()
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(counts + 1)
    joined = np.fromiter(chain.from_iterable(chain(map(numbers.__getitem__, words), (-1,)) for words in texts), np.int64, ends[-1])
    joined[ends - 1] = len(numbers) + np.arange(len(texts))
    runs = find_runs(joined, min_length, min_repeats, counts.max())
    edges = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    return [runs[a:b] - (end - count - 1, 0, 0) for a, b, end, count in zip(edges, edges[1:], ends, counts)]


def _kept(count: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if every run keeps only its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:count] == 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6,
                  min_repeats: int = 4, block_chars: int = 2_000_000) -> DataFrame:
    """List every document's periodic runs and cut each down to its first period.

    Words are separated by ASCII white space. Returns one row per input row:
    doc_id, runs (an array of start, length, period in words, by start, then
    period), strongest (the run with the most periods; of several the first, then
    that of the shortest period; null without runs) and collapsed (the words that
    no run holds after its first period, joined by single spaces). Null and empty
    texts have no words, no runs and an empty collapsed text; an empty table gives
    no rows. Texts of any length are searched whole, by one task each."""
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in in_blocks(texts, block_chars):
                found, strongest, collapsed = [], [], []
                words_of = [split(text) for text in texts[a:b]]
                for words, runs in zip(words_of, runs_of_texts(words_of, min_length, min_repeats)):
                    if len(runs):
                        words = [words[i] for i in np.flatnonzero(_kept(len(words), runs)).tolist()]
                    rows = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                    found.append(rows)
                    strongest.append(max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                    collapsed.append(" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(found, pa.list_(run_type)), pa.array(strongest, run_type), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "strongest", "collapsed"])

    one = "struct<start:long,length:long,period:long>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"doc_id long, runs array<{one}>, strongest {one}, collapsed string")
