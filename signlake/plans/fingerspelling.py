"""Fingerspelling and landmark-smoothing jobs built on ordered per-session
folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.functions.landmarks import gated_hand
from signlake.operators import folds
from signlake.operators.decode import decode_predictions
from signlake.operators.frames import CHUNK_FRAMES, FRAME, SESSION
from signlake.sources.label_maps import read_label_lookup
from signlake.sources.tables import read_table


def letter_frames(scored: DataFrame, lookup: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Scored frames -> (session_id, frame_no, gated_letter, has_hand, key)."""
    dec = decode_predictions(scored, lookup, threshold, keep=[SESSION, FRAME, "key", "probs"])
    return dec.select(SESSION, FRAME, "gated_letter", F.col("probs").isNotNull().alias("has_hand"), "key")


def _confirm(frames: DataFrame, hold: int, emit: str, schema: str) -> DataFrame:
    """Confirm letters over runs of equal frames, which are packed before one task reads a session in order."""
    folder = folds.RunConfirmer(hold, emit=emit)
    return folds.keyed_fold(folds.letter_runs(frames, folder.first), [SESSION], FRAME, folder, schema)


def confirmed_letters(frames: DataFrame, hold: int = 15) -> DataFrame:
    """Confirmation rows (session_id, frame_no, letter, word, text)."""
    return _confirm(frames, hold, "confirmations", folds.CONFIRM_SCHEMA)


def final_texts(frames: DataFrame, hold: int = 15) -> DataFrame:
    """One row per session: sentence, word, text and confirmation count."""
    return _confirm(frames, hold, "final", folds.FINAL_TEXT_SCHEMA)


def _frames(spark, data_dir, threshold=0.90):
    scored = read_table(spark, data_dir, "scored_frames")
    return letter_frames(scored, read_label_lookup(spark, data_dir), threshold)


def confirm_letters(spark: SparkSession, data_dir: str, hold: int = 15) -> DataFrame:
    return confirmed_letters(_frames(spark, data_dir), hold).select(SESSION, FRAME, "letter", "word")


def assemble_text(spark: SparkSession, data_dir: str, hold: int = 15) -> DataFrame:
    return final_texts(_frames(spark, data_dir), hold)


def raw_hands(frames: DataFrame) -> DataFrame:
    """Detection frames -> (session_id, frame_no, lh, rh), each hand as flat points, null when it is missing."""
    return frames.select(
        SESSION, FRAME,
        F.when(F.col("left_hand").isNotNull(), gated_hand(F.col("left_hand"), None)).alias("lh"),
        F.when(F.col("right_hand").isNotNull(), gated_hand(F.col("right_hand"), None)).alias("rh"))


def smoothed_hands(frames: DataFrame, alpha: float = 0.35, jump: float = 0.1,
                   chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Per session and hand: jump-aware exponential smoothing of the raw
    points (null when the hand is missing)."""
    segments = folds.presence_segments(raw_hands(frames), chunk_frames)
    return folds.keyed_fold(segments, [SESSION, "segment"], FRAME, folds.LandmarkSmoother(alpha, jump), folds.SMOOTH_SCHEMA)


def smooth_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_hands(read_table(spark, data_dir, "capture_frames"))


def bounding_boxes(smoothed: DataFrame, width: int = 640, height: int = 480) -> DataFrame:
    """Padded, clamped pixel box of each present smoothed hand; the side is
    mirrored for display ('Right' for the left hand)."""
    pad = int(0.02 * width)

    def box(col, side):
        xs = F.transform(F.transform(F.sequence(F.lit(0), F.lit(20)), lambda i: F.col(col)[i * 3]),
                         lambda v: (v * F.lit(float(width))).cast("int"))
        ys = F.transform(F.transform(F.sequence(F.lit(0), F.lit(20)), lambda i: F.col(col)[i * 3 + 1]),
                         lambda v: (v * F.lit(float(height))).cast("int"))
        return F.when(F.col(col).isNotNull(), F.struct(
            F.lit(side).alias("side_label"),
            F.greatest(F.lit(0), F.least(F.lit(width), F.array_min(xs)) - pad).alias("x0"),
            F.greatest(F.lit(0), F.least(F.lit(height), F.array_min(ys)) - pad).alias("y0"),
            F.least(F.lit(width), F.greatest(F.lit(0), F.array_max(xs)) + pad).alias("x1"),
            F.least(F.lit(height), F.greatest(F.lit(0), F.array_max(ys)) + pad).alias("y1")))

    both = smoothed.select(SESSION, FRAME, F.explode(F.array(box("lh_smooth", "Right"), box("rh_smooth", "Left"))).alias("b"))
    return both.where(F.col("b").isNotNull()).select(SESSION, FRAME, "b.side_label", F.col("b.x0").cast("int").alias("x0"),
                                                     F.col("b.y0").cast("int").alias("y0"),
                                                     F.col("b.x1").cast("int").alias("x1"),
                                                     F.col("b.y1").cast("int").alias("y1"))


def hand_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounding_boxes(smooth_landmarks(spark, data_dir))
