"""Put documents into shards of nearly equal bytes without parting equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signlake.llm.common import stored

#: Equal texts share a cell, the smallest unit that is placed. There are so
#: many cells whatever the size of the table, so their sizes fit the driver.
CELL_BITS = 17
#: Rows of a shard are numbered in so many strands at once.
STRANDS = 256


def _cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Fill shards in order up to ``capacity``; the cuts, or None if they don't suffice."""
    cuts, at, done = [], 0, 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, done + capacity, side="right"))
        if at == len(ends):
            return cuts
        cuts.append(at)
        done = int(ends[at - 1]) if at else 0
    return None


def minimax_partition(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut ordered sizes into at most ``shards`` runs whose largest sum is the
    least possible; returns the index at which each later run begins."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(np.max(sizes)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return _cuts(ends, shards, low)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  row_overhead: int = 16) -> DataFrame:
    """Give every row a shard and a gapless slot in it, by the minimax partition.

    A row weighs its text's UTF-8 bytes (null: none) plus ``row_overhead``.
    Cells of equal text hashes, in hash order, are the atomic groups; the
    smallest feasible shard capacity is binary-searched over their sizes. A
    cell that outweighs an even share, such as a hot group of copies, gets a
    shard of its own first, so that the rest still divides evenly.

    Returns doc_id, size, text_crc32 (0 for null), shard, slot. Rows with a
    null or repeated id are placed like any other; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("_cell"),
        F.pmod(F.xxhash64(id_col), F.lit(STRANDS)).cast("int").alias("_strand")), "sized-rows")
    cells = rows.groupBy("_cell").agg(F.sum("size").alias("size")).toPandas().sort_values("_cell")
    number, size = cells["_cell"].to_numpy(), cells["size"].to_numpy(dtype=np.int64)

    alone: list[int] = []
    while len(alone) < shards - 1 and len(size) > 1 and size.max() * (shards - len(alone)) > size.sum():
        at = int(size.argmax())
        alone.append(int(number[at]))
        number, size = np.delete(number, at), np.delete(size, at)
    starts = [int(number[i]) for i in minimax_partition(size, shards - len(alone))]
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("_cell") >= start).cast("int")
    for k, cell in enumerate(alone):
        shard = F.when(F.col("_cell") == cell, k).otherwise(shard)

    placed = rows.withColumn("shard", shard.cast("int"))
    before = Window.partitionBy("shard").orderBy("_strand").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_strand").agg(F.count("*").alias("_n"))
               .select("shard", "_strand", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    strand = Window.partitionBy("shard", "_strand").orderBy("doc_id", "text_crc32", "size")
    # At most shards * STRANDS offsets, whatever the size of the table.
    return (placed.withColumn("_nth", F.row_number().over(strand))
            .join(F.broadcast(offsets), ["shard", "_strand"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_offset") + F.col("_nth") - 1).cast("long").alias("slot")))
