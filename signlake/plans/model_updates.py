"""Letter models from labelled image folders, and models that grow with new recordings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import features as feat
from signlake.operators import ingest as ing
from signlake.operators import train as tr
from signlake.plans.feature_tables import read_feature_table, with_pose, write_feature_tables
from signlake.plans.ingest import image_manifest, next_sample_id, report
from signlake.plans.models import DEFAULT, _sample_features, build_and_train, detect_layout, train_classifier
from signlake.session import fresh_subdir
from signlake.sources.csv_files import read_landmark_csv
from signlake.sources.tables import read_table
from signlake.sources.versions import current_version, new_version, published_versions

log = logging.getLogger(__name__)


def _extracted(spark: SparkSession, data_dir: str, folder: str | None, csv_path: str | None, dataset: str) -> DataFrame:
    """The raw landmark table of an image folder or of CSV files."""
    if csv_path:
        table = read_landmark_csv(spark, csv_path)
        return feat.unpack_landmark_columns(ing.import_external_landmarks(table)) if detect_layout(table) == "external" else table
    images, hands = image_manifest(spark, data_dir, folder), read_table(spark, data_dir, "image_hands")
    report(ing.extraction_yield(images, hands), "images")
    samples = ing.extract_image_landmarks(images, hands, dataset).withColumn("sample_id", F.monotonically_increasing_id())
    return feat.unpack_landmark_columns(samples.drop("path"))


def images_to_models(spark: SparkSession, data_dir: str, phases: tuple[str, ...] = ("extract", "features", "train"),
                     cfg: tr.TrainConfig = DEFAULT, out: str | None = None, resume: bool = False,
                     folder: str | None = None, csv_path: str | None = None, dataset: str = "img") -> DataFrame:
    """Extract the landmarks of a labelled image folder, build its feature tables,
    and train the models <dataset>_raw, <dataset>_kinematic and <dataset>_angles_only.

    The folder is a stored listing, a real tree (``folder``, whose paths the hand
    detections carry) or, with ``csv_path``, a landmark table that was made from
    one. Phases that are not selected read what an earlier run left in ``out``;
    ``resume`` leaves out those that are finished. Returns one summary row per model."""
    out = out or fresh_subdir(spark, "image-models")
    todo = {phase for phase, part in (("extract", "raw"), ("features", "feature-tables"))
            if phase in phases and not (resume and published_versions(spark, f"{out}/{part}"))}
    if "extract" in todo:
        with new_version(spark, f"{out}/raw") as version:
            _extracted(spark, data_dir, folder, csv_path, dataset).write.parquet(version)
    return build_and_train(spark, out, "features" in todo, "train" in phases, cfg, resume, f"{dataset}_")


def add_recordings(spark: SparkSession, data_dir: str, raw_dir: str, table: str = "recording_frames") -> DataFrame:
    """Publish the raw landmark table with the samples of new recording sessions in ``raw_dir``.

    The new samples have ids above those in use. Returns the grown table."""
    raw = with_pose(read_table(spark, data_dir, "landmark_rows"))
    recorded = ing.capture_labelled_samples(read_table(spark, data_dir, table))
    new = recorded.withColumn("sample_id", F.lit(next_sample_id(spark, data_dir)) + F.monotonically_increasing_id())
    new = feat.unpack_landmark_columns(new.select("sample_id", "label", "source", "user_id", "lh", "rh", "pose"))
    with new_version(spark, raw_dir) as version:
        raw.select(new.columns).unionByName(new).write.parquet(version)
    return spark.read.parquet(current_version(spark, raw_dir))


def refresh_letter_model(spark: SparkSession, data_dir: str, out: str | None = None, cfg: tr.TrainConfig = DEFAULT,
                         run_name: str = "letters") -> DataFrame:
    """Train the letter model again with new recordings and compare it with the old one.

    The raw table, the feature tables and the model bundle ``run_name`` in ``out``
    change over one after the other, each as a whole. Both models are compared on
    the old one's test rows, which the new one never sees. Histories and reports of
    every training stay, numbered like the bundle's versions. Returns label,
    prediction and confidence of both models per test row."""
    out = out or fresh_subdir(spark, "letter-model")

    def train(rows: DataFrame, test_ids: DataFrame | None = None) -> DataFrame:
        number = len(published_versions(spark, f"{out}/bundles/{run_name}")) + 1
        path = fresh_subdir(spark, "predictions")
        train_classifier(spark, rows, "angles_only", cfg, f"{out}/bundles", run_name, f"{out}/reports/{number}",
                         test_ids)[1].write.parquet(path)
        return spark.read.parquet(path)

    old = train(_sample_features(spark, data_dir, "angles_only"))
    write_feature_tables(add_recordings(spark, data_dir, f"{out}/raw"), f"{out}/feature-tables")
    grown = read_feature_table(spark, f"{out}/feature-tables")
    new = train(grown.select("sample_id", "label", F.col("angles").alias("features")), old)
    both = old.select("sample_id", "label", F.col("predicted").alias("old_predicted"), F.col("conf").alias("old_conf")).join(
        new.select("sample_id", F.col("predicted").alias("new_predicted"), F.col("conf").alias("new_conf")), "sample_id")
    right = lambda which: F.avg((F.col(f"{which}_predicted") == F.col("label")).cast("double")).alias(f"{which}_accuracy")
    report(both.agg(F.count("*").alias("test_rows"), right("old"), right("new")), "letter models")
    return both
