"""Dataset profiling: label and source counts, shape, pose coverage, missing
cells, angle and coordinate ranges.

All are single aggregates with map-side partial aggregation, so a hot label
or source is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.functions.geometry import degrees
from signlake.functions.landmarks import EPS, coordinate_columns, pose_columns


def label_distribution(raw: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label exactly as stored (null is a group) plus a grand total."""
    return (raw.rollup(label).agg(F.count(F.lit(1)).alias("n"), F.grouping(label).alias("_g"))
            .select(F.col(label).alias("label"), (F.col("_g") == 1).alias("is_total"), "n"))


def source_distribution(raw: DataFrame) -> DataFrame:
    """Rows per source value (null is its own group)."""
    return raw.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def dataset_profile(raw: DataFrame) -> DataFrame:
    """One row: rows, columns, distinct non-null labels and their sorted list.

    Rows are first counted per label (a partial aggregate), so only the label
    vocabulary, not the rows, reaches the final single-row aggregate.
    """
    n_columns = len(raw.columns)
    per_label = raw.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.count("label").alias("n_labels"),
        F.sort_array(F.collect_list("label")).alias("labels"),
    )


def pose_coverage(raw: DataFrame) -> DataFrame:
    """Rows whose summed absolute pose value exceeds EPS (null/NaN skipped)."""
    def clean_abs(c):
        v = F.col(c)
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(F.abs(v))
    total = reduce(lambda a, b: a + b, [clean_abs(c) for c in pose_columns()])
    return (raw.agg(F.count_if(total > F.lit(EPS)).alias("with_pose"), F.count(F.lit(1)).alias("n_rows"))
            .select("with_pose", "n_rows",
                    F.try_divide(F.col("with_pose").cast("double"), F.col("n_rows")).alias("share")))


def missing_value_count(raw: DataFrame) -> DataFrame:
    """Null or NaN cells over the 144 coordinate columns, and rows affected."""
    flags = [(F.col(c).isNull() | F.isnan(F.col(c))).cast("long") for c in coordinate_columns()]
    per_row = reduce(lambda a, b: a + b, flags)
    return raw.select(per_row.alias("m")).agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("missing"),
        F.count_if(F.col("m") > 0).alias("rows_affected"))


def angle_stats(angles: DataFrame, group: str = "label") -> DataFrame:
    """Per group: sample count and min / max / mean of all angles > EPS.

    ``angles`` holds one ``angles`` array per sample. Values are filtered
    inside the row (no explode), then pooled by a partial aggregate.
    """
    kept = angles.select(group, F.filter("angles", lambda v: v > F.lit(EPS)).alias("v"))
    per_row = kept.select(
        group,
        F.size("v").alias("k"),
        F.array_min("v").alias("lo"),
        F.array_max("v").alias("hi"),
        F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x).alias("s"),
    )
    agg = per_row.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("k").alias("n_values"),
        F.min("lo").alias("min_rad"),
        F.max("hi").alias("max_rad"),
        F.sum(F.when(F.col("k") > 0, F.col("s"))).alias("s"),
    )
    mean = F.when(F.col("n_values") > 0, F.col("s") / F.col("n_values"))
    return agg.select(
        F.col(group).alias("label"), "n_samples", F.col("n_values").cast("long").alias("n_values"),
        "min_rad", "max_rad", mean.alias("mean_rad"), degrees(mean).alias("mean_deg"))


def coordinate_stats(kin: DataFrame) -> DataFrame:
    """Range and largest magnitude of the normalised coordinates ``cn``."""
    per_row = kin.select(F.array_min("cn").alias("lo"), F.array_max("cn").alias("hi"))
    return per_row.agg(F.min("lo").alias("min_value"), F.max("hi").alias("max_value")).select(
        "min_value", "max_value", F.greatest(F.abs("min_value"), F.abs("max_value")).alias("max_abs"))
