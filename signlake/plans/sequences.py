"""Phrase-clip and continuous-signing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import frames as fr
from signlake.operators import prepare as prep
from signlake.operators import sequences as seq
from signlake.session import fresh_subdir
from signlake.sources.label_maps import read_label_lookup, read_label_maps
from signlake.sources.tables import read_table


def _clips(spark, data_dir) -> DataFrame:
    return seq.assemble_clips(read_table(spark, data_dir, "clip_frames"), read_label_maps(spark, data_dir))


def assemble_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clips(spark, data_dir).select("clip_id", "label", "signer", "n_frames", "frames")


def pad_clips(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    return seq.pad_clips(_clips(spark, data_dir), length)


def resample_clips(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    return seq.resample_clips(_clips(spark, data_dir), length).select("clip_id", "label", "n_frames", "frames")


def clip_dataset(spark: SparkSession, data_dir: str, seed: int = 42, length: int = 30,
                 test_share: float = 0.2) -> DataFrame:
    """Resampled clips with label ids, split by clip before any augmentation."""
    res = seq.resample_clips(_clips(spark, data_dir), length)
    return prep.holdout_split(res, "clip_id", seed, test_share)


def prepare_clip_dataset(spark: SparkSession, data_dir: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Store the clip dataset below ``out`` (by default a new shared folder) and return its clips."""
    paths = write_clip_dataset(spark, data_dir, out or fresh_subdir(spark, "clip-dataset"), seed)
    return spark.read.parquet(paths["clips"]).select("clip_id", "label", "label_id", "split", "n_frames", "frames")


def write_clip_dataset(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> dict:
    """Validate, split and store the clip dataset partitioned by split, the
    augmented training clips, the quarantined clips and the label map."""
    ds = clip_dataset(spark, data_dir, seed)
    bad = ds.where(~((F.size("frames") == 30) & F.forall("frames", lambda f: F.size(f) == seq.FEATURE_WIDTH)))
    n_bad = bad.count()
    if n_bad:
        raise ValueError(f"{n_bad} clips are not 30 x {seq.FEATURE_WIDTH}")
    ds.write.partitionBy("split").parquet(f"{out_dir}/clips")
    stored = spark.read.parquet(f"{out_dir}/clips")
    seq.augment_speed(stored.where(F.col("split") == "train"), seed).write.parquet(
        f"{out_dir}/train_augmented")
    frames = read_table(spark, data_dir, "clip_frames")
    words = seq.phrase_lookup(read_label_maps(spark, data_dir))
    keyed = frames.select("clip_id", F.lower(prep.strip_text(F.col("phrase"))).alias("key")).distinct()
    keyed.join(words, "key", "left_anti").write.parquet(f"{out_dir}/quarantine")
    read_label_maps(spark, data_dir).where(F.col("map_name") == "words_full").write.parquet(
        f"{out_dir}/label_map")
    return {"clips": f"{out_dir}/clips", "augmented": f"{out_dir}/train_augmented"}


def augment_speed(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    train = clip_dataset(spark, data_dir, seed).where(F.col("split") == "train")
    return seq.augment_speed(train, seed)


def _words(spark, data_dir) -> DataFrame:
    scores = fr.session_frames(read_table(spark, data_dir, "word_scores"))
    return seq.decoded_words(scores, read_label_lookup(spark, data_dir))


def spot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.spot_words(_words(spark, data_dir))


def continuous_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.continuous_sentences(_words(spark, data_dir))
