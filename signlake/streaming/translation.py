"""Translate continuous signing into live subtitles with a trained phrase model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import prepare as prep
from signlake.operators import sequences as seq
from signlake.operators import train as tr
from signlake.operators.frames import FRAME, SESSION, session_frames, session_window
from signlake.plans.fingerspelling import confirmed_letters
from signlake.plans.live import live_feature_frames
from signlake.plans.models import _sample_features, train_classifier, train_clip_classifier
from signlake.session import fresh_subdir
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA
from signlake.streaming.jobs import read_stream
from signlake.streaming.ordered import SessionStream, read_results, run_to_table
from signlake.streaming.recognition import score_frames

NEUTRAL = "Neutral"


def score_windows(frames: DataFrame, model, labels: list[str], means: list[float], scales: list[float],
                  length: int = 30) -> DataFrame:
    """The most likely phrase (``top``, ``conf``) of the last ``length`` frames
    at every frame with that many; Neutral with confidence 1 where none of them has a hand."""
    keep = [SESSION, FRAME, "ts", "key"]
    vectors = live_feature_frames(session_frames(frames), keep)
    last = session_window().rowsBetween(-(length - 1), 0)
    frame = F.coalesce("features", F.array_repeat(F.lit(0.0), seq.FEATURE_WIDTH))
    windows = vectors.select(*keep, F.collect_list(frame).over(last).alias("frames"),
                             F.count("features").over(last).alias("with_hand")).where(F.size("frames") == length)
    flat = windows.select(*keep, "with_hand", F.flatten("frames").alias("features"))
    scaled = prep.apply_standardize(flat, means, scales).withColumn(
        "features", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))))
    scored = tr.score(model, labels, scaled, [*keep, "with_hand"])
    hands = F.col("with_hand") > 0
    return scored.select(*keep, F.when(hands, F.col("predicted")).otherwise(F.lit(NEUTRAL)).alias("top"),
                         F.when(hands, F.col("conf")).otherwise(F.lit(1.0)).alias("conf"))


def subtitle_stream(frames: DataFrame, bundle: tuple) -> SessionStream:
    """Detection-frame stream -> phrase, accepted words and subtitle at every frame."""
    return SessionStream(frames.drop("received_at"), SESSION,
                         lambda sessions: seq.subtitles(score_windows(sessions, *bundle)))


def stream_phrase_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the phrase model, translate the live frames with the saved bundle
    and store the finished sentences."""
    base = fresh_subdir(spark, "translation")
    train_clip_classifier(spark, data_dir, out=f"{base}/model")
    frames = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    run_to_table(subtitle_stream(frames, tr.load_bundle(spark, f"{base}/model", "clips")), f"{base}/stream", f"{base}/checkpoint")
    found = read_results(spark, f"{base}/stream", SESSION)
    seq.continuous_sentences(found.drop("accepted", "subtitle"), finished=True).write.parquet(f"{base}/sentences")
    return found.select(SESSION, FRAME, F.col("top").alias("phrase"), "conf", "accepted", "subtitle")


def spelling_frames(phrases: DataFrame, letters: DataFrame, sure_phrase: float = 0.85, sure_letter: float = 0.90) -> DataFrame:
    """The frames by which letters are confirmed: a sure letter counts only where no phrase is sure."""
    both = letters.join(phrases.select(SESSION, FRAME, F.col("conf").alias("phrase_conf")), [SESSION, FRAME], "left")
    open_ = F.coalesce(F.col("phrase_conf") <= F.lit(sure_phrase), F.lit(True))
    spelt = open_ & (F.col("conf") >= F.lit(sure_letter)) & F.col("letter").rlike("^[A-Z]$")
    return both.select(SESSION, FRAME, F.when(spelt, F.col("letter")).alias("gated_letter"),
                       F.col("letter").isNotNull().alias("has_hand"), "key")


def mixed_subtitle_stream(frames: DataFrame, phrase_bundle: tuple, letter_bundle: tuple,
                          feature_set: str = "angles_only") -> SessionStream:
    """Detection-frame stream -> subtitles of phrases, with spelt words where the phrase model is unsure."""
    def compute(sessions: DataFrame) -> DataFrame:
        phrases = score_windows(sessions, *phrase_bundle)
        letters = score_frames(session_frames(sessions), *letter_bundle, feature_set)
        everywhere = letters.select(SESSION, FRAME, F.timestamp_micros("ended_us").alias("ts"), "key").join(
            phrases.select(SESSION, FRAME, "top", "conf"), [SESSION, FRAME], "left")
        return seq.mixed_subtitles(everywhere, confirmed_letters(spelling_frames(phrases, letters)))
    return SessionStream(frames.drop("received_at"), SESSION, compute)


def stream_mixed_subtitles(spark: SparkSession, data_dir: str, cfg: tr.TrainConfig = tr.TrainConfig()) -> DataFrame:
    """Train a phrase and a letter model, then subtitle the live frames with both:
    phrases where they are sure, and names and unknown words letter by letter.

    One row per frame; phrase and conf are null until a session has as many frames as the phrase model takes."""
    base = fresh_subdir(spark, "mixed-subtitles")
    train_clip_classifier(spark, data_dir, cfg, f"{base}/phrases")
    train_classifier(spark, _sample_features(spark, data_dir, "angles_only"), "angles_only", cfg, f"{base}/letters", "letters")
    frames = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    stream = mixed_subtitle_stream(frames, tr.load_bundle(spark, f"{base}/phrases", "clips"), tr.load_bundle(spark, f"{base}/letters", "letters"))
    run_to_table(stream, f"{base}/stream", f"{base}/checkpoint")
    return read_results(spark, f"{base}/stream", SESSION)
