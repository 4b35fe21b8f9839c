"""Exact de-duplication with a two-pass Bloom filter, in DataFrame functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import stored


def _slots(bits: int) -> list[Column]:
    """The filter positions, from 1, of a text's hash."""
    return [F.pmod(F.xxhash64("text_sha256", F.lit(probe)), F.lit(bits)) + 1 for probe in (1, 2)]


def _is_set(bitmap: Column, slot: Column) -> Column:
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1, F.lit(False))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bits: int = 1 << 29) -> DataFrame:
    """Tell for every row whether it is the one that stays of its equal texts.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty. The first pass counts hashes per slot of a Bloom filter
    and keeps, as bitmaps, the slots hit more than once. The second pass probes
    it: a row with an unrepeated slot is certainly unique and passes straight
    through; only the others shuffle, to be compared by their full SHA-256. The
    filter has 16 bits a row and at most ``max_filter_bits`` (64 MB), so it can
    always be broadcast; a fuller filter only lets more rows shuffle.

    Returns one row per input row: doc_id, keep_id (the largest id of the equal
    texts), group_size, kept, text_sha256 (lower-case hex of the normalised
    text). Exactly one row of a group is kept, also where ids repeat; an id of
    null counts as smallest. An empty table gives no rows.
    """
    normal = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.sha2(normal, 256).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("_row_no")), "text-hashes")
    bits = min(max_filter_bits, max(1 << 15, 1 << (16 * rows.count()).bit_length()))
    repeated = (rows.select(F.explode(F.array(*_slots(bits))).alias("slot"))
                .groupBy("slot").count().where("count > 1"))
    bloom = stored(repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")), "repeated-hashes")

    probed = rows
    for name, slot in zip(("_first", "_second"), _slots(bits)):
        part = F.broadcast(bloom.select(F.col("bucket").alias(f"{name}_bucket"), F.col("bitmap").alias(f"{name}_map")))
        probed = probed.join(part, F.bitmap_bucket_number(slot) == F.col(f"{name}_bucket"), "left")
    first, second = _slots(bits)
    probed = probed.select(*rows.columns, (_is_set(F.col("_first_map"), first)
                                           & _is_set(F.col("_second_map"), second)).alias("_maybe"))
    unique = probed.where("not _maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    maybe = probed.where("_maybe")
    by_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    groups = stored(maybe.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.max_by("_row_no", by_id).alias("_keep_row")), "copy-groups")
    copies = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("_row_no") == F.col("_keep_row")).alias("kept"), "text_sha256")
    return unique.unionByName(copies)
