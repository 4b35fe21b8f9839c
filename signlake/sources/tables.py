"""Readers for the landmark tables and the declared schemas of the live streams.

Tables live in one folder as ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = (
    "hand_import", "landmark_rows", "capture_frames", "scored_frames", "trial_runs",
    "word_scores", "image_files", "image_hands", "clip_frames", "label_maps", "epoch_logs",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name; a missing table is an error."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# A detected point as the live detector emits it.
POINT = T.StructType([
    T.StructField("x", T.FloatType()), T.StructField("y", T.FloatType()),
    T.StructField("z", T.FloatType()), T.StructField("visibility", T.FloatType()),
    T.StructField("presence", T.FloatType()),
])

# Live detection frames.
CAPTURE_FRAMES_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("left_hand", T.ArrayType(POINT)),
    T.StructField("right_hand", T.ArrayType(POINT)),
    T.StructField("body", T.ArrayType(POINT)),
    T.StructField("received_at", T.TimestampType()),
])

# Per-frame class probabilities from the letter model.
SCORED_FRAMES_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("vocab", T.StringType()),
    T.StructField("probs", T.ArrayType(T.FloatType())),
    T.StructField("key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Per-frame phrase probabilities from the continuous phrase model.
WORD_SCORES_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("vocab", T.StringType()),
    T.StructField("probs", T.ArrayType(T.FloatType())),
    T.StructField("key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
