"""Dataset preparation: label cleaning, label encoding, seeded stratified
splits, standardisation statistics and training-log replays.

Exact splits need each row's rank within its label in a seeded hash order.
Ranking a whole label in one window would put a dominant label in one task,
so rows are ranked inside (label, hash bucket) windows and each bucket's
offset comes from a small per-bucket count table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Leading / trailing whitespace of any kind, as text cleaning strips it.
WHITESPACE_EDGES = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"

# Number of hash buckets a stratum is spread over when ranking rows.
RANK_BUCKETS = 256


def strip_text(c: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, Unicode)."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def clean_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Drop rows whose label is null or blank; strip the rest, keeping case."""
    cleaned = strip_text(F.col(label).cast("string"))
    return df.where(F.col(label).isNotNull()).withColumn(label, cleaned).where(F.col(label) != "")


def encode_labels(clean: DataFrame, label: str = "label") -> DataFrame:
    """(label, label_id, n): distinct labels numbered from 0 in code-point
    order. The ranking runs over the label vocabulary only."""
    counts = clean.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(label)) - 1
    return counts.select(F.col(label).alias("label"), rank.cast("int").alias("label_id"), "n")


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the seed and ``cols``: a repeatable random order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def hash_rank(df: DataFrame, strata: list[str], id_col: str, seed: int) -> DataFrame:
    """Adds ``_rank`` (1-based position in seeded hash order, ties by id)
    and ``_n`` (stratum size) within each stratum.

    The bucket is the hash's top byte, so ordering by bucket then hash is the
    same as ordering by hash; windows run per (strata, bucket).
    """
    h = df.withColumn("_h", seeded_hash(seed, id_col)).withColumn("_b", F.shiftright(F.col("_h"), 56))
    counts = h.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    group = [F.col(c) for c in strata] if strata else [F.lit(0)]
    sw = Window.partitionBy(*group).orderBy("_b")
    offsets = counts.select(
        *strata, "_b",
        F.coalesce(F.sum("_c").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*group)).alias("_n"))
    within = F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_h", id_col))
    ranked = h.select("*", within.alias("_r"))
    # The offsets table has one row per (stratum, bucket); adaptive execution
    # broadcasts it at run time when its measured size is small.
    joined = ranked.join(offsets, strata + ["_b"])
    return joined.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def stratified_split(clean: DataFrame, seed: int = 42, label: str = "label",
                     id_col: str = "sample_id") -> DataFrame:
    """Adds ``split``: per label of n rows exactly t = (15n + 50) div 100
    'test', then (176(n - t) + 500) div 1000 'validation', the rest 'train'.
    Membership depends only on the seed and the row id."""
    r = hash_rank(clean, [label], id_col, seed)
    t = F.floor((F.col("_n") * 15 + 50) / 100)
    v = F.floor(((F.col("_n") - t) * 176 + 500) / 1000)
    split = (F.when(F.col("_rank") <= t, F.lit("test"))
             .when(F.col("_rank") <= t + v, F.lit("validation")).otherwise(F.lit("train")))
    return r.withColumn("split", split).drop("_rank", "_n")


def holdout_split(df: DataFrame, id_col: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Adds ``split``: exactly ceil(test_share * N) rows 'test', rest 'train'."""
    r = hash_rank(df, [], id_col, seed)
    t = F.ceil(F.col("_n") * F.lit(test_share))
    return r.withColumn("split", F.when(F.col("_rank") <= t, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_n")


def standardize_stats(features: DataFrame, col: str = "features") -> DataFrame:
    """(idx, mean, std, scale) per feature position: population standard
    deviation, scale 1.0 for constant features; nulls skipped."""
    ex = features.select(F.posexplode(col).alias("idx", "v"))
    s = ex.groupBy("idx").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    return s.select(F.col("idx").cast("int").alias("idx"), "mean", "std",
                    F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
                    .alias("scale"))


def stats_arrays(stats: DataFrame) -> DataFrame:
    """Per-feature statistics as one row of ``mean`` and ``scale`` arrays
    ordered by idx (bounded by the feature width)."""
    return stats.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "mean", "scale"))), lambda s: s["mean"]).alias("means"),
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "mean", "scale"))), lambda s: s["scale"]).alias("scales"))


def apply_standardize(df: DataFrame, means: list[float], scales: list[float], col: str = "features") -> DataFrame:
    """(x - mean) / scale per position, with the statistics as one literal each."""
    m, sc = F.lit(np.array(means, float)), F.lit(np.array(scales, float))
    return df.withColumn(col, F.zip_with(F.zip_with(F.col(col), m, lambda x, a: x - a), sc, lambda x, b: x / b))


def early_stopping(logs: DataFrame, patience: int = 5, max_epochs: int = 50) -> DataFrame:
    """Where each logged run stops under early stopping on validation loss
    and which epoch's weights it keeps (earliest lowest loss up to the stop)."""
    d = logs.dropDuplicates(["run_id", "epoch"])
    w = Window.partitionBy("run_id").orderBy("epoch")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    v = F.nanvl(F.col("val_loss"), F.lit(None).cast("double"))
    e = d.select("run_id", "run_name", "epoch", v.alias("v"), F.row_number().over(w).alias("rn")).where(
        F.col("rn") <= max_epochs)
    prior = F.min("v").over(before)
    imp = e.select("*", (F.col("v").isNotNull() & (prior.isNull() | (F.col("v") < prior))).alias("imp"))
    last_imp = F.max(F.when(F.col("imp"), F.col("rn"))).over(upto)
    waits = imp.select("*", (F.col("rn") - F.coalesce(last_imp, F.lit(0))).alias("wait"))
    stop = waits.groupBy("run_id").agg(
        F.first("run_name").alias("run_name"),
        F.min(F.when(F.col("wait") >= patience, F.col("rn"))).alias("stop_rn"),
        F.max("rn").alias("last_rn"))
    j = waits.join(stop.select("run_id", "stop_rn", "last_rn"), "run_id")
    j = j.where(F.col("rn") <= F.coalesce("stop_rn", "last_rn"))
    per = j.groupBy("run_id").agg(
        F.max_by("epoch", "rn").alias("stop_epoch"),
        F.min_by("epoch", F.when(F.col("v").isNotNull(), F.struct(F.col("v"), F.col("rn")))).alias("_be"),
        F.min("v").alias("best_val_loss"),
        F.max(F.col("wait") >= patience).alias("stopped_early"))
    out = per.join(stop.select("run_id", "run_name"), "run_id")
    best_epoch = F.when(F.col("best_val_loss").isNotNull(), F.col("_be"))
    return out.select("run_id", "run_name", F.col("stop_epoch").cast("int").alias("stop_epoch"),
                      best_epoch.cast("int").alias("best_epoch"), "best_val_loss",
                      F.coalesce("stopped_early", F.lit(False)).alias("stopped_early"))
