"""Remove long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash cuts texts into phrases at triggers that depend on nearby bytes
alone, so equal passages are cut alike wherever they stand. Every string of the
searched length belongs to the phrase of its trigger, the position with the least
hash in it, and equal strings to phrases with an equal core around the trigger.

* A phrase whose core occurs nowhere else holds no repeated string.
* If all phrases with a core are equal, the first one stays and the others go.
* The rest form the dictionary. Its suffix array, joined with the places where its
  phrases occur, gives the strings in corpus order: equal ones stand together,
  earliest first.

So the sorting of suffixes is left to the few phrases at the edges of repeated
passages, however repetitive the corpus is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import document_key, in_blocks, ragged, stored, sums

#: Bytes that the rolling hash sees at once.
SEEN = 8
#: Bytes that are cut into phrases together; a longer text is cut in several pieces.
BLOCK = 1 << 18
#: Phrases whose suffixes are sorted together.
SORTED_TOGETHER = 50_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX[0]
    values = (values ^ (values >> np.uint64(32))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count - 1, base, np.uint64))))


def _seen_from(data: np.ndarray) -> np.ndarray:
    """The SEEN bytes from each position on, as one number each, in byte order."""
    seen = data.astype(np.uint64)
    for width in (1, 2, 4):
        seen = (seen[:-width] << np.uint64(8 * width)) | seen[width:]
    return seen


def _cut(data: np.ndarray, ends: np.ndarray, length: int, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the joined texts, which end at ``ends``, into phrases: (start, strings, core, key) of each.

    A phrase stands for the ``strings`` strings of ``length`` bytes that start from its start on."""
    hashes = _mixed(_seen_from(data))
    place = np.uint64((1 << 24) - 1)
    least, width, window = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1, length - SEEN + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    trigger = (least & place).astype(np.int64)

    # A string holds half its length before its trigger or after it; those bytes and the trigger are its core.
    half = (length - SEEN) // 2
    starts = np.arange(len(trigger))
    after = starts > trigger - half
    inside = np.ones(len(trigger), bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1):end] = False
    phrase = np.where(inside, 2 * trigger + after, -1)
    first = np.flatnonzero(np.diff(phrase, prepend=-2))
    strings = np.diff(np.append(first, len(phrase)))
    first, strings = first[inside[first]], strings[inside[first]]

    core_length = np.where(after[first], length - half, half + SEEN)
    core_start = trigger[first] - np.where(after[first], 0, half)
    core = after[first].astype(np.uint64)
    for offset in range(0, length, SEEN):
        core = _mixed(core ^ hashes[core_start + np.minimum(offset, core_length - SEEN)])
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)])))
    key = (total[first + strings + length - SEEN] - total[first]) * inverses[first]
    return first, strings, core.view(np.int64), key.view(np.int64)


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """Columns _doc, _text, start, strings, core, key and again: whether the document has the same core before."""
    base = 0x2545F4914F6CDD1D

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, inverses = _powers(base, 2 * BLOCK + length), _powers(pow(base, -1, 1 << 64), 2 * BLOCK + length)
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            for a, b in in_blocks(texts, BLOCK):
                parts = [(i, at, texts[i][at:at + BLOCK + length - 1]) for i in range(a, b)
                         for at in range(0, max(1, len(texts[i]) - length + 1), BLOCK)]
                found = []
                for low, high in in_blocks([part for _, _, part in parts], BLOCK + length):
                    sizes = np.array([len(part) for _, _, part in parts[low:high]])
                    if sizes.sum() < length:
                        continue
                    ends = np.cumsum(sizes)
                    first, *rest = _cut(np.frombuffer(b"".join(part for _, _, part in parts[low:high]), np.uint8), ends, length, powers, inverses)
                    part = np.searchsorted(ends, first, "right")
                    row, offset = np.array([(i, at) for i, at, _ in parts[low:high]]).T
                    found.append((row[part], first - (ends - sizes - offset)[part], *rest))
                if not found:
                    continue
                row, start, strings, core, key = (np.concatenate(column) for column in zip(*found))
                order = np.lexsort((start, core, row))
                again = np.zeros(len(row), bool)
                again[order[1:]] = (np.diff(row[order]) == 0) & (np.diff(core[order]) == 0)
                where = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_doc").take(where), batch.column("_text").take(where), pa.array(start.astype(np.int32)),
                     pa.array(strings.astype(np.int32)), pa.array(core), pa.array(key), pa.array(again)],
                    ["_doc", "_text", "start", "strings", "core", "key", "again"])

    return docs.mapInArrow(cut, "_doc long, _text long, start int, strings int, core long, key long, again boolean")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position on, among all of them; equal strings rank
    the same. The last ones, which reach beyond the end, have no meaning."""
    data = np.append(data, np.zeros(length, np.uint8))
    ranks, width = _seen_from(data), SEEN
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        if width == length:
            return ranks.astype(np.int64)
        step = min(width, length - width)
        ranks, width = (ranks[:-step] << np.uint64(32)) | ranks[step:], width + step


def _later_strings(phrases: pd.DataFrame, length: int) -> pd.DataFrame:
    """Put the strings of some phrases into corpus order and list those with an equal one before, as
    _doc, _text, start, strings; where ``split`` is set, the others too, each with a digest."""
    distinct, numbers = {}, []
    for text in phrases["bytes"]:
        numbers.append(distinct.setdefault(text, len(distinct)))
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    data = np.frombuffer(b"".join(distinct), np.uint8)
    ranks = suffix_ranks(data, length)
    numbers = np.array(numbers)
    strings = sizes[numbers] - length + 1
    place = ragged((np.cumsum(sizes) - sizes)[numbers], strings)
    row = np.repeat(np.arange(len(phrases)), strings)
    start = ragged(phrases["start"].to_numpy(np.int64), strings)
    doc, text = phrases["_doc"].to_numpy()[row], phrases["_text"].to_numpy()[row]

    order = np.lexsort((start, text, doc, ranks[place]))
    rank_new = np.diff(ranks[place][order], prepend=-1) != 0
    text_new = rank_new | (np.diff(doc[order], prepend=0) != 0) | (np.diff(text[order], prepend=0) != 0)
    text_new[0] = True
    lead = lambda new: order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] > doc[lead(rank_new)]) | (start[order] > start[lead(text_new)])

    new = np.diff(np.where(later, row, -1), prepend=-2) != 0
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(later)))[later[first]]
    first = first[later[first]]
    found = pd.DataFrame({"_doc": doc[first], "_text": text[first], "start": start[first], "strings": runs, "digest": None})
    open_ = np.flatnonzero(~later & phrases["split"].to_numpy()[row])
    digests = [hashlib.blake2b(data[p:p + length].tobytes(), digest_size=16).digest() for p in place[open_].tolist()]
    return pd.concat((found, pd.DataFrame({"_doc": doc[open_], "_text": text[open_], "start": start[open_], "strings": 1, "digest": digests})))


def repeated_strings(docs: DataFrame, length: int = 100, most: int = SORTED_TOGETHER) -> DataFrame:
    """Where ``length`` bytes start that also start earlier, as _doc, _text, start and strings
    (how many such strings start there, one byte after the other).

    ``docs`` has columns _doc, _text and text. ``most`` phrases are sorted
    together; those of a more frequent core are sorted in several groups first,
    whose earliest strings then meet by digest."""
    cores = _phrases(docs, length).groupBy("core").agg(
        F.min("_doc").alias("first_doc"), (F.min("key") != F.max("key")).alias("differ"), F.count("*").alias("n"))
    cores = stored(cores.where("n > 1"), "phrase-cores")
    met = stored(_phrases(docs, length).drop("key").join(cores, "core").where("differ or again or _doc > first_doc")
                 .select("_doc", "_text", "start", "strings", "differ", F.when(F.col("differ"), F.col("core")).alias("core"),
                         F.when(F.col("differ"), F.col("n")).alias("n")), "repeated-phrases")

    differing = met.where("differ")
    groups = F.lit(differing.count() // most + 1)
    by_text = differing.groupBy("_doc", "_text").agg(F.collect_set(F.struct("core", "n", "start", "strings")).alias("phrases"))
    cut_out = lambda p: F.struct(p["core"].alias("core"), p["n"].alias("n"), p["start"].alias("start"),
                                 F.substring("data", p["start"] + 1, p["strings"] + (length - 1)).alias("bytes"))
    encoded = docs.select("_doc", "_text", F.encode("text", "utf-8").alias("data"))
    dictionary = encoded.join(by_text, ["_doc", "_text"]).select("_doc", "_text", F.transform("phrases", cut_out).alias("phrases")).select(
        "_doc", "_text", F.inline("phrases"))
    split = F.col("n") > most
    group = F.when(split, F.xxhash64("core", F.pmod(F.xxhash64("_doc"), F.ceil(F.col("n") / most)))).otherwise(F.pmod("core", groups))
    ordered = stored(dictionary.select("_doc", "_text", "start", "bytes", split.alias("split"), group.alias("group")).groupBy("group", "split").applyInPandas(
        lambda phrases: _later_strings(phrases, length), "_doc long, _text long, start long, strings long, digest binary"), "ordered-strings")
    earliest = ordered.where("digest is not null").groupBy("digest").agg(F.min("_doc").alias("first_doc"))
    columns = ["_doc", "_text", F.col("start").cast("long").alias("start"), F.col("strings").cast("long").alias("strings")]
    return (met.where("not differ").select(*columns)
            .unionByName(ordered.where("digest is null").select(*columns))
            .unionByName(ordered.join(earliest, "digest").where("_doc > first_doc").select(*columns)))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   most: int = SORTED_TOGETHER) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same text; the
    strings are those of the given texts in UTF-8, so overlapping ones count, and
    none crosses from one text to the next. ``length`` is at least 24.

    Returns one row per input row: doc_id, n_bytes, removed (an array of start and
    length in bytes, in order, without overlaps) and kept (the other bytes, joined;
    they may cut a character). Null and empty texts have no bytes. Where two rows
    have the same id neither is earlier, so that repeated rows all stay as they
    are; for a null id stands a hash of the text. An empty table gives no rows."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *document_key(id_col, text_col), F.col(text_col).alias("text"))
    spans = repeated_strings(rows.drop("doc_id"), length, most).groupBy("_doc", "_text").agg(
        F.collect_set(F.struct("start", "strings")).alias("spans"))
    span_type = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, found = (text or "").encode(), []
                for start, end in sorted((s["start"], s["start"] + s["strings"] + length - 1) for s in spans or ()):
                    if found and start <= found[-1][1]:
                        found[-1][1] = max(found[-1][1], end)
                    else:
                        found.append([start, end])
                edges = [0, *(edge for span in found for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "length": b - a} for a, b in found])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span_type)),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(stored(spans, "repeated-spans"), ["_doc", "_text"], "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
