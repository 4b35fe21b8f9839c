"""Build the stored feature tables that training and profiling read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.functions.landmarks import pose_columns
from signlake.operators import features as feat
from signlake.operators import profile
from signlake.session import fresh_subdir
from signlake.sources.tables import read_table
from signlake.sources.versions import current_version, new_version

log = logging.getLogger(__name__)
TABLE_META = ["label", "source", "user_id"]


def with_pose(raw: DataFrame) -> DataFrame:
    """The raw table; pose columns that it lacks are added as zeros, with a warning."""
    absent = [c for c in pose_columns() if c not in raw.columns]
    if absent:
        log.warning("%d pose columns are absent; samples are centred on their hands alone", len(absent))
    return raw.withColumns({c: F.lit(0.0) for c in absent}) if absent else raw


def write_feature_tables(raw: DataFrame, out: str, angles_table: bool = True) -> DataFrame:
    """Compute every sample's features once and replace the feature tables in ``out``.

    ``features`` holds sample_id, metadata and the arrays ``cn`` and ``angles``;
    ``kinematic`` (185 flat columns) and, unless switched off, ``angles`` (41)
    are derived from it. The tables change over together when all are complete;
    readers of the earlier ones finish undisturbed. Returns ``features``; read
    any of them with ``read_feature_table``."""
    spark = raw.sparkSession
    samples = feat.landmark_arrays(with_pose(raw))
    with new_version(spark, out) as version:
        feat.kinematic_columns(samples, feat.META).write.parquet(f"{version}/features")
        stored = spark.read.parquet(f"{version}/features")
        feat.kinematic_wide(stored, TABLE_META).write.parquet(f"{version}/kinematic")
        if angles_table:
            feat.angles_wide(stored, TABLE_META).write.parquet(f"{version}/angles")
    return stored


def read_feature_table(spark: SparkSession, out: str, name: str = "features") -> DataFrame:
    """``features``, ``kinematic`` or ``angles`` as ``write_feature_tables`` left it last."""
    return spark.read.parquet(f"{current_version(spark, out)}/{name}")


def log_profile(raw: DataFrame, features: DataFrame) -> dict[str, dict]:
    """Log what the data looks like, one line per aspect; every figure is one aggregate row."""
    raw = with_pose(raw)
    aspects = {
        "dataset": profile.dataset_profile(raw).drop("labels"),
        "pose coverage": profile.pose_coverage(raw),
        "missing values": profile.missing_value_count(raw),
        "angles": profile.angle_stats(features.select(F.lit("all").alias("label"), "angles")).drop("label"),
        "coordinates": profile.coordinate_stats(features),
    }
    found = {name: (row.asDict() if (row := one.first()) else {}) for name, one in aspects.items()}
    found["sources"] = {r["source"]: r["n"] for r in profile.source_distribution(raw).orderBy(F.desc("n")).take(20)}
    for name, figures in found.items():
        log.info("%s: %s", name, figures)
    return found


def build_kinematic_tables(spark: SparkSession, data_dir: str, out: str | None = None,
                           angles_table: bool = True) -> DataFrame:
    """Build or rebuild the kinematic and angles-only tables of all raw samples in ``out`` and log their profile."""
    raw = read_table(spark, data_dir, "landmark_rows")
    features = write_feature_tables(raw, out or fresh_subdir(spark, "feature-tables"), angles_table)
    log_profile(raw, features)
    return features
