"""Jobs over live detection frames (``capture_frames``) and per-frame model
scores (``scored_frames``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import decode
from signlake.operators import features as feat
from signlake.operators import frames as fr
from signlake.sources.label_maps import read_label_lookup, read_label_maps, rejected_label_maps
from signlake.sources.tables import read_table

log = logging.getLogger(__name__)


# Reference SQL (DuckDB) for the per-frame timing and session reports.
FRAME_RATE_LATENCY_SQL = """
WITH f AS (SELECT DISTINCT ON (session_id, frame_no) * FROM scored_frames),
w AS (
  SELECT session_id, frame_no, ended_at, started_at,
         count(*) OVER win AS n, first_value(ended_at) OVER win AS first_end
  FROM f WINDOW win AS (PARTITION BY session_id ORDER BY frame_no ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT session_id, frame_no,
       CASE WHEN n > 1 AND epoch_us(ended_at) <> epoch_us(first_end)
            THEN (n - 1) / ((epoch_us(ended_at) - epoch_us(first_end)) / 1e6) ELSE 0.0 END AS fps,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000.0 AS latency_ms
FROM w
"""

SESSION_HEALTH_SQL = """
WITH per_frame AS (
  SELECT session_id, frame_no, count(*) AS copies, min(user_id) AS user_id, min(ts) AS ts,
         max((left_hand IS NULL AND right_hand IS NULL)::INT) AS handless,
         max((epoch_us(received_at) - epoch_us(ts) > 10000000)::INT) AS late
  FROM capture_frames GROUP BY session_id, frame_no)
SELECT session_id, min(user_id) AS user_id, count(*) AS frames, sum(copies - 1)::BIGINT AS duplicates,
       (max(frame_no) - min(frame_no) + 1 - count(*))::BIGINT AS gaps, sum(handless)::BIGINT AS handless,
       sum(late)::BIGINT AS late, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN epoch_us(max(ts)) <> epoch_us(min(ts))
            THEN (count(*) - 1) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) ELSE 0.0 END AS fps
FROM per_frame GROUP BY session_id
"""

DECODE_FRAME_PREDICTIONS_SQL = """
WITH maps AS (
  SELECT map_name, j.key AS label, j.value::INT AS label_id
  FROM label_maps, json_each(trim(body)) AS j
  WHERE json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT'),
lk AS (SELECT map_name, label_id, min(label) AS label FROM maps GROUP BY map_name, label_id),
f AS (SELECT DISTINCT ON (session_id, frame_no) session_id, frame_no, vocab, probs FROM scored_frames),
a AS (SELECT session_id, frame_no, vocab,
             CASE WHEN probs IS NOT NULL THEN (list_position(probs, list_max(probs)) - 1)::INT END AS pred_idx,
             CASE WHEN probs IS NOT NULL THEN probs[list_position(probs, list_max(probs))]::DOUBLE ELSE 0.0 END AS conf
      FROM f)
SELECT a.session_id, a.frame_no, a.pred_idx, lk.label AS letter, a.conf,
       CASE WHEN a.conf >= 0.90 THEN lk.label END AS gated_letter
FROM a LEFT JOIN lk ON lk.map_name = a.vocab AND lk.label_id = a.pred_idx
"""


def _capture(spark, data_dir):
    return read_table(spark, data_dir, "capture_frames")


def _scored(spark, data_dir):
    return read_table(spark, data_dir, "scored_frames")


def load_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label maps parsed into (map_name, label, label_id); rejected maps are logged."""
    rejected = rejected_label_maps(read_table(spark, data_dir, "label_maps")).take(20)
    if rejected:
        log.warning("label maps rejected as invalid: %s", [r.map_name for r in rejected])
    return read_label_maps(spark, data_dir)


def extract_frame_landmarks(spark: SparkSession, data_dir: str, hand_threshold: float = 0.7,
                            pose_threshold: float = 0.5) -> DataFrame:
    return fr.extract_frame_landmarks(_capture(spark, data_dir), hand_threshold, pose_threshold)


def live_feature_frames(frames: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct live frames -> ``keep`` + the 182-value kinematic vector, null
    when neither hand list was detected (no hand-confidence gate)."""
    arr = fr.live_arrays(frames, keep + [])
    kin = feat.kinematic_vector(arr.select(*keep, "lh", "rh", "pose", "any_hand"), keep + ["any_hand"])
    return kin.select(*keep, F.when(F.col("any_hand"), F.col("features")).alias("features"))


def frame_kinematic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """182-value kinematic vector per distinct live frame (null without a hand)."""
    frames = fr.distinct_frames(_capture(spark, data_dir))
    return live_feature_frames(frames, [fr.SESSION, fr.FRAME])


def pixel_features(spark: SparkSession, data_dir: str, width: int = 640, height: int = 480) -> DataFrame:
    """Legacy 42-value pixel feature of the left hand, else the right hand."""
    frames = fr.distinct_frames(_capture(spark, data_dir)).where(
        F.col("left_hand").isNotNull() | F.col("right_hand").isNotNull())
    use_left = F.col("left_hand").isNotNull()
    pts = F.when(use_left, F.col("left_hand")).otherwise(F.col("right_hand"))
    px = F.transform(pts, lambda p: F.least((p["x"] * F.lit(float(width))).cast("int"), F.lit(width - 1)))
    py = F.transform(pts, lambda p: F.least((p["y"] * F.lit(float(height))).cast("int"), F.lit(height - 1)))
    staged = frames.select(fr.SESSION, fr.FRAME, F.when(use_left, "left").otherwise("right").alias("hand_used"),
                           px.alias("px"), py.alias("py"))
    rel = F.flatten(F.transform(F.arrays_zip("px", "py"), lambda t: F.array(
        (t["px"] - F.col("px")[0]).cast("double"), (t["py"] - F.col("py")[0]).cast("double"))))
    with_rel = staged.select(fr.SESSION, fr.FRAME, "hand_used", rel.alias("rel"))
    big = F.array_max(F.transform("rel", lambda v: F.abs(v)))
    div = F.when(big == 0, F.lit(1.0)).otherwise(big)
    return with_rel.select(fr.SESSION, fr.FRAME, "hand_used",
                           F.transform("rel", lambda v: v / div).alias("pixels"))


def hand_presence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.hand_presence_events(_capture(spark, data_dir))


def session_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.session_health(_capture(spark, data_dir))


def sliding_clips(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Last ``length`` kinematic vectors (zeros for handless frames) at every
    frame with enough history."""
    frames = fr.session_frames(_capture(spark, data_dir))
    vec = live_feature_frames(frames, [fr.SESSION, fr.FRAME])
    vec = vec.select(fr.SESSION, fr.FRAME, F.coalesce("features", F.array_repeat(F.lit(0.0), 182)).alias("v"))
    return fr.sliding_windows(vec, "v", length)


def decode_frame_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    frames = fr.distinct_frames(_scored(spark, data_dir))
    return decode.decode_predictions(frames, read_label_lookup(spark, data_dir), threshold)


def top_k_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    frames = fr.distinct_frames(_scored(spark, data_dir))
    return decode.top_k_predictions(frames, read_label_lookup(spark, data_dir), k)


def _decoded(spark, data_dir, threshold=0.90, extra=None):
    return decode.decoded_session_frames(_scored(spark, data_dir), read_label_lookup(spark, data_dir),
                                         threshold, extra)


def stable_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    v = decode.stable_vote(_decoded(spark, data_dir))
    return v.select(fr.SESSION, fr.FRAME, "buffer_len", "top_votes", "stable_letter")


def stable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    v = decode.stable_vote(_decoded(spark, data_dir))
    return decode.stable_changes(v).select(fr.SESSION, fr.FRAME, F.col("stable_letter").alias("letter"))


def letter_transitions(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    return decode.letter_transitions(_decoded(spark, data_dir, threshold))


def route_active_model(spark: SparkSession, data_dir: str, initial: str = "kinematic",
                       available: tuple[str, ...] = decode.MODELS) -> DataFrame:
    frames = fr.session_frames(_scored(spark, data_dir)).select(fr.SESSION, fr.FRAME, "key")
    return decode.route_active_model(frames, initial, available).select(fr.SESSION, fr.FRAME, "model", "segment")


def frame_rate_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.frame_rate_latency(_scored(spark, data_dir))


def late_frame_audit(spark: SparkSession, data_dir: str, allowed_delay_s: float = 10.0) -> DataFrame:
    return fr.late_frame_audit(_scored(spark, data_dir), allowed_delay_s)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.latency_percentiles(_scored(spark, data_dir))
