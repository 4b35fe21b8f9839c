"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import document_key, stored, with_key
from signlake.llm.components import connected_components

#: Reference fingerprints; distances to them bound the distance between two others.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)
#: A run of fingerprints with the same key that is longer than this is dealt out by longer keys.
LONGEST_RUN = 20_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 if there is no word.

    A-Z are lower-cased, words are parted by ASCII white space; a bit is set if
    it is set in over half of the shingles' XXH64 values (seed 42)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    # Byte j of column s counts bit 8j + s; 255 rows fill a byte.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64).T.ravel()
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))],
                                             [*batch.schema.names[:-1], "print"])
    return run


def link_within_runs(run: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For sorted run numbers and their fingerprints, a label each: rows of a run
    share a label if links of at most ``max_distance`` bits join them.

    Pairs are compared at growing offsets, all runs at once. A pair is passed
    over if already joined, discarded if its distances to some pivot differ by
    more than ``max_distance``, and verified by its own distance otherwise."""
    label = np.arange(len(run))
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    first = np.arange(len(run) - 1)
    for offset in range(1, len(run)):
        first = first[:np.searchsorted(first, len(run) - offset)]
        first = first[run[first] == run[first + offset]]
        if not len(first):
            break
        left = first[label[first] != label[first + offset]]
        left = left[np.abs(table[left] - table[left + offset]).max(axis=1, initial=0) <= max_distance]
        left = left[np.bitwise_count(prints[left] ^ prints[left + offset]) <= max_distance]
        if len(left):
            root = {}
            def find(x):
                while x in root:
                    x = root[x]
                return x
            for a, b in zip(label[left].tolist(), label[left + offset].tolist()):
                a, b = find(a), find(b)
                if a != b:
                    root[max(a, b)] = min(a, b)
            changed = np.arange(len(run))
            changed[list(root)] = [find(x) for x in root]
            label = changed[label]
    return label


def _links(max_distance: int, longest: int):
    """Sorted (scheme, key, print) rows to links (a, b); a run that is too long
    comes out as its prints with b null."""
    def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
        scheme, key, prints = columns
        new = np.concatenate(([True], (scheme[1:] != scheme[:-1]) | (key[1:] != key[:-1])))
        run = np.cumsum(new)
        shared = np.bincount(run)[run] > 1
        run, prints = run[shared], prints[shared]
        label = link_within_runs(run, prints.view(np.uint64), max_distance)
        linked = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)], None
        alone = lambda prints: pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64())], ["a", "b"])
        for batch in batches:
            if not len(batch):
                continue
            rest = [np.concatenate((a, b.to_numpy(zero_copy_only=False))) for a, b in zip(rest, batch.columns)]
            if crowded is not None:
                more = (rest[0] == crowded[0]) & (rest[1] == crowded[1])
                yield alone(rest[2][more])
                rest = [x[~more] for x in rest]
                if not len(rest[0]):
                    continue
                crowded = None
            last = int(np.argmax((rest[0] == rest[0][-1]) & (rest[1] == rest[1][-1])))
            if last:
                yield compared([x[:last] for x in rest])
            rest = [x[last:] for x in rest]
            if len(rest[0]) > longest:
                crowded = (rest[0][0], rest[1][0])
                yield alone(rest[2])
                rest = [x[:0] for x in rest]
        if len(rest[0]):
            yield compared(rest)
    return run


def _link_prints(prints: DataFrame, max_distance: int, blocks: int, longest: int) -> DataFrame:
    """Links that join all fingerprints (column print, distinct) that at most
    ``max_distance`` differing bits connect.

    Cut into ``blocks`` blocks, two such fingerprints agree in at least
    ``blocks - max_distance`` of them; each choice of that many blocks is a key."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
             for chosen in combinations(range(blocks), blocks - max_distance)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(signed(m)).cast("long")) for m in masks])
    keyed = prints.select(F.posexplode(keys).alias("scheme", "key"), "print")
    # The last resort, keys of over half the bits, takes runs of any length.
    last = blocks >= 2 * max_distance + 2
    found = stored(keyed.repartition("scheme", "key").sortWithinPartitions("scheme", "key")
                   .mapInArrow(_links(max_distance, 1 << 62 if last else longest), "a long, b long"), "fingerprint-links")
    links = found.where("b is not null")
    if last or found.where("b is null").isEmpty():
        return links
    crowded = found.where("b is null").select(F.col("a").alias("print")).distinct()
    return links.unionByName(_link_prints(crowded, max_distance, blocks + 1, longest))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          max_distance: int = 4, longest_run: int = LONGEST_RUN) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_distance`` bits.

    Equal fingerprints are one from the start, so copies cost nothing more.
    Returns _doc, _text (the key of ``with_key``), doc_id, print (the 64 bits as
    a long), group (a number for the group), component_id: the smallest id in
    the group, where a null id counts as a hash of its text. Texts without words, null
    included, have fingerprint zero and are linked like any other."""
    rows = docs.select(*document_key(id_col, text_col), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(_fingerprints(shingle), "_doc long, _text long, doc_id long, print long"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("_doc").alias("least")), "distinct-fingerprints")
    blocks = max_distance + 2
    links = _link_prints(distinct.select("print"), max_distance, blocks, longest_run)
    member = stored(connected_components(links), "fingerprint-groups")
    grouped = distinct.join(member.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("group"))
    grouped = stored(grouped, "grouped-fingerprints")
    least = stored(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group-ids")
    named = stored(grouped.join(least, "group").select("print", "group", "component_id"), "named-fingerprints")
    return prints.join(named, "print").select("_doc", "_text", "doc_id", "print", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """One document of each group, the one with the smallest id; columns as they were."""
    groups = near_duplicate_groups(docs, id_col, text_col, **rules)
    keepers = stored(groups.groupBy("group").agg(F.min(F.struct("_doc", "_text")).alias("keeper")).select("keeper.*"), "kept-documents")
    return (with_key(docs, id_col, text_col).join(keepers, ["_doc", "_text"], "left_semi")
            .dropDuplicates(["_doc", "_text"]).select("_row.*"))
