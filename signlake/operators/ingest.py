"""Ingest: the external two-hand table, labelled capture sessions and
labelled image folders, all converted to the raw landmark layout
(sample metadata plus lh / rh / pose arrays)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signlake.functions.landmarks import (
    HAND_WIDTH, POSE_WIDTH, external_hand_columns, gated_hand, gated_pose, hand_mean_confidence,
    nan_to_null, point_array, zeros,
)
from signlake.operators.frames import FRAME, SESSION, norm_key, session_frames, session_window
from signlake.operators.prepare import strip_text

IMPORT_SOURCE = "kaggle_hand_landmarks"
IMPORT_USER = "kaggle"
IMAGE_SUFFIX = r"(?i)\.(jpg|jpeg|png)$"


def _external_hand(df: DataFrame, side: str) -> Column:
    cols = set(df.columns)
    return F.array(*[nan_to_null(F.col(c)) if c in cols else F.lit(0.0) for c in external_hand_columns(side)])


def import_external_landmarks(external: DataFrame, id_offset: int | Column = 0) -> DataFrame:
    """External two-hand rows -> raw layout, bound by column name.

    label is ``target`` stripped and upper-cased (a null target becomes
    'NAN'); missing hand columns become 0.0 and the pose is zeros. Every row
    is kept. ``sample_id`` is ``id_offset`` plus a unique per-row id.
    """
    if "target" not in external.columns:
        raise ValueError("external landmark table has no 'target' column")
    label = F.coalesce(F.upper(strip_text(F.col("target").cast("string"))), F.lit("NAN"))
    offset = id_offset if isinstance(id_offset, Column) else F.lit(int(id_offset))
    return external.select(
        (offset + F.monotonically_increasing_id()).alias("sample_id"),
        label.alias("label"),
        F.lit(IMPORT_SOURCE).alias("source"),
        F.lit(IMPORT_USER).alias("user_id"),
        _external_hand(external, "left").alias("lh"),
        _external_hand(external, "right").alias("rh"),
        zeros(POSE_WIDTH).alias("pose"),
    )


def capture_keys(frames: DataFrame) -> DataFrame:
    """Per distinct frame: the label and recording state set by keys on
    earlier frames of the session (a key acts after its own frame)."""
    k = norm_key()
    set_label = (F.when(k.rlike("^[A-Z]$") | k.rlike("^[1-9]$"), k)
                 .when(k == "NEUTRAL", F.lit("Neutral")))
    w = session_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    f = session_frames(frames)
    return f.select(
        "*",
        F.last(set_label, ignorenulls=True).over(before).alias("cur_label"),
        (F.coalesce(F.sum((k == "SPACE").cast("int")).over(before), F.lit(0)) % 2 == 1).alias("recording"),
        F.row_number().over(upto).alias("frames_so_far"),
    )


def capture_labelled_samples(frames: DataFrame, hand_threshold: float = 0.7,
                             pose_threshold: float = 0.7) -> DataFrame:
    """Frames recorded under a label with a hand passing the confidence gate,
    as webcam samples (session_id, frame_no, label, source, user_id, lh, rh,
    pose) plus ``frames_so_far``."""
    keyed = capture_keys(frames)
    ok_l = F.coalesce(hand_mean_confidence(F.col("left_hand")) >= F.lit(hand_threshold), F.lit(False))
    ok_r = F.coalesce(hand_mean_confidence(F.col("right_hand")) >= F.lit(hand_threshold), F.lit(False))
    kept = keyed.where(F.col("recording") & F.col("cur_label").isNotNull() & (ok_l | ok_r))
    return kept.select(
        SESSION, FRAME, F.col("cur_label").alias("label"), F.lit("webcam").alias("source"), "user_id",
        gated_hand(F.col("left_hand"), hand_threshold).alias("lh"),
        gated_hand(F.col("right_hand"), hand_threshold).alias("rh"),
        gated_pose(F.col("body"), pose_threshold).alias("pose"),
        "frames_so_far",
    )


def running_counts(samples: DataFrame) -> DataFrame:
    """Recorded samples so far per (session, label), and frames so far."""
    w = Window.partitionBy(SESSION, "label").orderBy(FRAME).rowsBetween(Window.unboundedPreceding, 0)
    return samples.select(SESSION, FRAME, "label", F.count(F.lit(1)).over(w).alias("n_so_far"),
                          F.col("frames_so_far").cast("long").alias("frames_so_far"))


def common_root(files: DataFrame) -> str:
    """Deepest folder containing every listed path (from the smallest and the
    largest path, which bound the common prefix of all of them)."""
    row = files.agg(F.min("path").alias("lo"), F.max("path").alias("hi")).first()
    if row is None or row.lo is None:
        return ""
    prefix = os.path.commonprefix([row.lo, row.hi])
    return prefix[: prefix.rfind("/")] if "/" in prefix else ""


def image_manifest(files: DataFrame, root: str | None = None) -> DataFrame:
    """Images ROOT/CLASS/FILE exactly one folder below the root, with a
    .jpg / .jpeg / .png name in any case, outside the '{' folder."""
    root = common_root(files) if root is None else root.rstrip("/")
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    parts = F.split(rel, "/")
    m = files.where(F.col("path").startswith(root + "/")).select("path", parts.alias("p"))
    m = m.where((F.size("p") == 2) & (F.col("p")[0] != "{") & (F.col("p")[0] != "")
                & F.col("p")[1].rlike(IMAGE_SUFFIX))
    return m.select("path", F.col("p")[0].alias("class_dir"), F.upper(F.col("p")[0]).alias("label"),
                    F.col("p")[1].alias("file_name"))


def image_status(hands: DataFrame) -> DataFrame:
    """Per path: ok (a readable row with a hand) and readable-without-hand."""
    return hands.groupBy("path").agg(
        F.max(F.col("readable") & F.col("hand_idx").isNotNull()).alias("ok"),
        F.max(F.col("readable")).alias("readable"))


def extraction_yield(manifest: DataFrame, hands: DataFrame) -> DataFrame:
    """Per label: ok, failed and no-hand image counts, plus a total row."""
    j = manifest.join(image_status(hands), "path", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    no_hand = ~ok & F.coalesce(F.col("readable"), F.lit(False))
    r = j.rollup("label").agg(F.count_if(ok).alias("ok"), F.count_if(~ok).alias("fail"),
                              F.count_if(no_hand).alias("no_hand"), F.grouping("label").alias("_g"))
    return r.where((F.col("_g") == 1) | F.col("label").isNotNull()).select("label", "ok", "fail", "no_hand")


def extract_image_landmarks(manifest: DataFrame, hands: DataFrame, dataset: str = "asl") -> DataFrame:
    """One raw sample per accepted image with a detected hand; the last hand
    on each side wins, a missing side is zeros, the pose is zeros."""
    det = hands.where(F.col("readable") & F.col("hand_idx").isNotNull())
    side = F.coalesce(F.col("side"), F.when(F.col("hand_idx") == 0, F.lit("Right")).otherwise(F.lit("Left")))
    det = det.select("path", "hand_idx", side.alias("s"), "points")
    per = det.groupBy("path").agg(
        F.max_by("points", F.when(F.col("s") == "Left", F.col("hand_idx"))).alias("left"),
        F.max_by("points", F.when(F.col("s") == "Right", F.col("hand_idx"))).alias("right"))
    j = manifest.join(per, "path")
    return j.select(
        "path", "label", F.lit(f"{dataset}_img").alias("source"), F.lit("dataset").alias("user_id"),
        F.coalesce(point_array(F.col("left")), zeros(HAND_WIDTH)).alias("lh"),
        F.coalesce(point_array(F.col("right")), zeros(HAND_WIDTH)).alias("rh"),
        zeros(POSE_WIDTH).alias("pose"))


def limit_per_class(manifest: DataFrame, n: int = 50) -> DataFrame:
    """At most ``n`` images per label, first by file name then path.

    ``row_number() <= n`` lets Spark keep only each partition's top ``n``
    per label before the shuffle, so a dominant label does not move all of
    its rows.
    """
    w = Window.partitionBy("label").orderBy("file_name", "path")
    r = manifest.select("path", "label", F.row_number().over(w).alias("rank"))
    return r.where(F.col("rank") <= n).select("path", "label", F.col("rank").cast("int").alias("rank"))
