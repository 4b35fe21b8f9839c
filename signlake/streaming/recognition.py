"""Live letter recognition: score detection frames with a trained letter
model and decode stable letters for many sessions at once."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import features as feat
from signlake.operators import folds
from signlake.operators import prepare as prep
from signlake.operators import train as tr
from signlake.operators.frames import FRAME, SESSION, live_arrays, micros
from signlake.session import fresh_subdir
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA
from signlake.streaming.keyed_state import fold_stream, read_folds, run_folds


def score_frames(frames: DataFrame, model, labels: list[str], means: list[float], scales: list[float],
                 feature_set: str) -> DataFrame:
    """Detection frames -> (session_id, frame_no, key, ended_us, letter, conf).

    A frame without a detected hand, or with one that lacks a feature, gets a
    null letter and confidence 0.
    """
    arr = live_arrays(frames, [SESSION, FRAME, "key", "ts"])
    vec = feat.featurize(arr, feature_set, keys=[SESSION, FRAME, "key", "ts", "any_hand"])
    vec = vec.withColumn("any_hand", F.col("any_hand") & ~F.exists("features", lambda v: v.isNull()))
    scaled = prep.apply_standardize(vec, means, scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    scored = model.transform(scaled.withColumn("fv", array_to_vector("features")))
    out = scored.select(SESSION, FRAME, "key", "ts", "any_hand", vector_to_array("probability").alias("probs"))
    out = out.select("*", F.array_position("probs", F.array_max("probs")).cast("int").alias("_pos"))
    return out.select(SESSION, FRAME, "key", micros(F.col("ts")).alias("ended_us"),
                      F.when(F.col("any_hand"), tr.label_of(F.col("_pos"), labels)).alias("letter"),
                      F.when(F.col("any_hand"), F.element_at("probs", F.col("_pos"))).otherwise(F.lit(0.0))
                      .alias("conf"))


def recognise(spark: SparkSession, data_dir: str, feature_set: str = "angles_only",
              cfg: tr.TrainConfig = tr.TrainConfig()) -> DataFrame:
    """Train on the raw sample table, then stream the detection frames
    through the model and the stable-letter decoder (which also drops
    redelivered frames)."""
    from signlake.plans.models import _sample_features, train_classifier
    from signlake.streaming.jobs import read_stream
    base = fresh_subdir(spark, "recognition")
    run, _ = train_classifier(spark, _sample_features(spark, data_dir, feature_set), feature_set, cfg,
                              bundle_dir=f"{base}/bundles", run_name=feature_set)
    src = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    scored = score_frames(src, run.model, run.labels, run.means, run.scales, feature_set)
    decoded = fold_stream(scored, SESSION, FRAME, folds.StableLetterFold(), folds.STABLE_LETTER_SCHEMA)
    run_folds(decoded, f"{base}/out", f"{base}/checkpoint")
    return read_folds(spark, f"{base}/out", SESSION).drop("_at")


def typing_stream(frames: DataFrame, bundle: tuple, feature_set: str = "angles_only", threshold: float = 0.90,
                  hold: int = 15) -> DataFrame:
    """Detection-frame stream -> every frame's letter and the text typed after it and its key.

    Only sure letters from A to Z are typed; digits and the neutral pose are not."""
    scored = score_frames(frames, *bundle, feature_set)
    typed = F.when((F.col("conf") >= F.lit(threshold)) & F.col("letter").rlike("^[A-Z]$"), F.col("letter"))
    rows = scored.select(SESSION, FRAME, "letter", "conf", typed.alias("gated_letter"), F.col("letter").isNotNull().alias("has_hand"), "key")
    return fold_stream(rows, SESSION, FRAME, folds.TypingFold(hold), folds.TYPING_SCHEMA)


def stream_typed_text(spark: SparkSession, data_dir: str, feature_set: str = "angles_only",
                      cfg: tr.TrainConfig = tr.TrainConfig()) -> DataFrame:
    """Train and save a letter model, then type text with it from the live hands:
    one row per frame with its letter, confidence and the text so far."""
    from signlake.plans.models import _sample_features, train_classifier
    from signlake.streaming.jobs import read_stream
    base = fresh_subdir(spark, "typing")
    train_classifier(spark, _sample_features(spark, data_dir, feature_set), feature_set, cfg,
                     bundle_dir=f"{base}/bundles", run_name=feature_set)
    src = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    run_folds(typing_stream(src, tr.load_bundle(spark, f"{base}/bundles", feature_set), feature_set), f"{base}/out", f"{base}/checkpoint")
    return read_folds(spark, f"{base}/out", SESSION).drop("_at")
