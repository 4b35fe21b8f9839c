"""Ingest jobs: external landmark import, labelled capture sessions and
labelled image folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import features as feat
from signlake.operators import ingest as ing
from signlake.session import fresh_subdir
from signlake.sources.image_folders import list_image_folder, qualified
from signlake.sources.tables import read_table, table_exists, table_path

log = logging.getLogger(__name__)


def next_sample_id(spark: SparkSession, *raw_dirs: str) -> int:
    """First sample id above every id in the raw tables of these folders (0 if there are none)."""
    tables = [read_table(spark, d, "landmark_rows") for d in raw_dirs if table_exists(spark, d, "landmark_rows")]
    return max([0] + [row.m + 1 for t in tables if (row := t.agg(F.max("sample_id").alias("m")).first()).m is not None])


def add_samples(samples: DataFrame, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Append collected samples to the raw landmark table in ``raw_dir``, with new ids.

    The samples are first stored as collected, so that their ids stay the same
    if a task runs again; rows are not de-duplicated. Ids lie above those of the
    tables in both folders. ``data_dir`` itself is only read; by default the
    table goes to a new folder below the shared one. Returns the stored samples."""
    spark = samples.sparkSession
    raw_dir = raw_dir or fresh_subdir(spark, "raw")
    first, path = next_sample_id(spark, data_dir, raw_dir), fresh_subdir(spark, "samples")
    samples.withColumn("sample_id", F.lit(first) + F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    wide = feat.unpack_landmark_columns(stored.select("sample_id", "label", "source", "user_id", "lh", "rh", "pose"))
    wide.write.mode("append").parquet(table_path(raw_dir, "landmark_rows"))
    return stored


def report(counts: DataFrame, what: str, most: int = 100) -> None:
    """Log a small table of counts, at most ``most`` of its rows."""
    for row in counts.take(most):
        log.info("%s: %s", what, row.asDict())


def import_external_landmarks(spark: SparkSession, data_dir: str, raw_dir: str | None = None,
                              dry_run: bool = False) -> DataFrame:
    """Append the external two-hand table to the raw table; returns the new rows.

    A dry run writes nothing and returns the number of rows per label."""
    rows = ing.import_external_landmarks(read_table(spark, data_dir, "hand_import"))
    if dry_run:
        return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return add_samples(rows, data_dir, raw_dir).select("sample_id", "label", "source", "user_id", "lh", "rh", "pose")


def capture_labelled_samples(spark: SparkSession, data_dir: str, raw_dir: str | None = None,
                             table: str = "capture_frames") -> DataFrame:
    """Append the frames recorded under a label to the raw table; returns them by session and frame."""
    recorded = ing.capture_labelled_samples(read_table(spark, data_dir, table)).drop("frames_so_far")
    stored = add_samples(recorded, data_dir, raw_dir)
    report(stored.groupBy("label").count(), "recorded samples")
    return stored.drop("sample_id")


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = read_table(spark, data_dir, "capture_frames")
    return ing.running_counts(ing.capture_labelled_samples(frames))


def image_manifest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The labelled images of a stored listing or, with ``folder``, of a real folder tree."""
    if folder:
        return ing.image_manifest(list_image_folder(spark, folder), qualified(spark, folder))
    return ing.image_manifest(read_table(spark, data_dir, "image_files"))


def extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.extraction_yield(image_manifest(spark, data_dir), read_table(spark, data_dir, "image_hands"))


def extract_image_landmarks(spark: SparkSession, data_dir: str, dataset: str = "asl",
                            raw_dir: str | None = None) -> DataFrame:
    """Append one raw sample per image with a hand to the raw table (a new one by default); returns them by path."""
    found = ing.extract_image_landmarks(image_manifest(spark, data_dir), read_table(spark, data_dir, "image_hands"), dataset)
    stored = add_samples(found, data_dir, raw_dir)
    report(extraction_yield(spark, data_dir), "images")
    return stored.drop("sample_id")


def collect_raw_landmarks(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Build one raw landmark table from the external table, the image folder and the recording sessions."""
    raw_dir = raw_dir or fresh_subdir(spark, "raw")
    import_external_landmarks(spark, data_dir, raw_dir)
    extract_image_landmarks(spark, data_dir, raw_dir=raw_dir)
    capture_labelled_samples(spark, data_dir, raw_dir, "recording_frames")
    raw = read_table(spark, raw_dir, "landmark_rows")
    for column in ("label", "source"):
        report(raw.groupBy(column).count(), f"raw samples by {column}")
    return feat.pack_landmark_columns(raw).select("sample_id", "label", "source", "user_id", "lh", "rh", "pose")


def limit_per_class(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return ing.limit_per_class(image_manifest(spark, data_dir), n)
