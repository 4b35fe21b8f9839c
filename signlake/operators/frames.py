"""Per-session frame handling for live detection and scoring streams.

Frames are keyed by ``(session_id, frame_no)``; a redelivered frame is an
exact copy of the original. Operators that order frames within a session
hash-partition by ``session_id`` once, de-duplicate inside that partitioning
and run all their windows on it, so each job shuffles the frames once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signlake.functions.landmarks import (
    EPS, HAND_WIDTH, POSE_WIDTH, gated_hand, gated_pose, is_present, zeros,
)

SESSION = "session_id"
FRAME = "frame_no"


def distinct_frames(frames: DataFrame, key: str = SESSION, order: str = FRAME) -> DataFrame:
    """One row per (key, order) pair (copies collapse to one)."""
    return frames.dropDuplicates([key, order])


def session_frames(frames: DataFrame, key: str = SESSION, order: str = FRAME) -> DataFrame:
    """Distinct frames, hash-partitioned by session.

    The de-duplication and any later window over ``key`` reuse this single
    exchange instead of shuffling by (key, order) and then again by key.
    """
    return frames.repartition(key).dropDuplicates([key, order])


def session_window(key: str = SESSION, order: str = FRAME):
    return Window.partitionBy(key).orderBy(order)


# Frame numbers per look-back chunk: about 36 minutes of 30 fps video.
CHUNK_FRAMES = 65536


def lookback_chunks(frames: DataFrame, halo: int, keys: list[str] | None = None, order: str = FRAME,
                    chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Rows split into ``_chunk`` ranges of ``chunk_frames`` frame numbers per
    key, each chunk also holding copies (``_halo`` true) of the ``halo`` rows
    just before it.

    A window over ``keys + ["_chunk"]`` that looks back at most ``halo`` rows
    then gives the same values on the real rows as the same window over
    ``keys`` alone, while a very long session is spread over many tasks. The
    rows before a chunk lie in its ``halo`` preceding non-empty chunks, so each
    chunk's last ``halo`` rows are offered to the next ``halo`` chunks and the
    latest ``halo`` offers are kept. Rows must be distinct on (keys, order).
    """
    keys = keys or [SESSION]
    base = frames.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_frames)).cast("long")).repartition(
        *keys, "_chunk")
    real = base.withColumn("_halo", F.lit(False))
    if halo <= 0:
        return real
    latest = Window.partitionBy(*keys, "_chunk").orderBy(F.col(order).desc())
    tails = base.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= halo).drop("_r")
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    following = base.select(*keys, "_chunk").distinct().select(
        *keys, "_chunk", F.array(*[F.lead("_chunk", i).over(by_chunk) for i in range(1, halo + 1)]).alias("_next"))
    offered = tails.join(following, keys + ["_chunk"]).select(
        *[c for c in base.columns if c != "_chunk"],
        F.explode(F.filter("_next", lambda c: c.isNotNull())).alias("_chunk"))
    kept = offered.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= halo).drop("_r")
    return real.unionByName(kept.withColumn("_halo", F.lit(True)).repartition(*keys, "_chunk"))


def chunk_window(keys: list[str] | None = None, order: str = FRAME):
    return Window.partitionBy(*(keys or [SESSION]), "_chunk").orderBy(order)


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def norm_key(c: str = "key") -> Column:
    """Key name trimmed (any whitespace) and upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def hand_seen(points: Column) -> Column:
    """A detected hand list holding a point with some |coordinate| > EPS."""
    eps = F.lit(EPS)
    return F.coalesce(
        points.isNotNull() & F.exists(points, lambda p: (F.abs(p["x"]) > eps) | (F.abs(p["y"]) > eps)
                                      | (F.abs(p["z"]) > eps)),
        F.lit(False))


def extract_frame_landmarks(frames: DataFrame, hand_threshold: float = 0.7,
                            pose_threshold: float = 0.5) -> DataFrame:
    """Flatten detections into gated lh / rh / pose arrays with presence flags.

    A hand is kept when its mean point confidence reaches ``hand_threshold``;
    a pose point is zeroed when its visibility is below ``pose_threshold``.
    Frames without a hand are kept (``has_hand`` false).
    """
    flat = distinct_frames(frames).select(
        SESSION, FRAME, "ts",
        gated_hand(F.col("left_hand"), hand_threshold).alias("lh"),
        gated_hand(F.col("right_hand"), hand_threshold).alias("rh"),
        gated_pose(F.col("body"), pose_threshold).alias("pose"),
    )
    flags = flat.select(
        "*",
        is_present(F.col("lh"), HAND_WIDTH).alias("lh_ok"),
        is_present(F.col("rh"), HAND_WIDTH).alias("rh_ok"),
        is_present(F.col("pose"), POSE_WIDTH).alias("pose_ok"),
    )
    return flags.withColumn("has_hand", F.col("lh_ok") | F.col("rh_ok"))


def live_arrays(frames: DataFrame, keep: list[str], pose_threshold: float = 0.5) -> DataFrame:
    """Live-scoring layout: ungated hands (zeros when not detected), pose
    points gated by visibility, and ``any_hand`` (a hand list was detected)."""
    return frames.select(
        *keep,
        F.coalesce(gated_hand(F.col("left_hand"), None), zeros(HAND_WIDTH)).alias("lh"),
        F.coalesce(gated_hand(F.col("right_hand"), None), zeros(HAND_WIDTH)).alias("rh"),
        gated_pose(F.col("body"), pose_threshold).alias("pose"),
        (F.col("left_hand").isNotNull() | F.col("right_hand").isNotNull()).alias("any_hand"),
    )


def hand_presence_events(frames: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """'found' / 'lost' whenever a session's hand presence flips; sessions
    start with no hand. Runs per frame-number chunk with a one-frame look-back."""
    f = distinct_frames(frames).select(
        SESSION, FRAME, (hand_seen(F.col("left_hand")) | hand_seen(F.col("right_hand"))).alias("has"))
    s = lookback_chunks(f, 1, chunk_frames=chunk_frames)
    prev = F.lag("has", 1, False).over(chunk_window())
    ev = (F.when(F.col("has") & ~prev, F.lit("found"))
          .when(~F.col("has") & prev, F.lit("lost")))
    return s.select(SESSION, FRAME, "_halo", ev.alias("event")).where(
        ~F.col("_halo") & F.col("event").isNotNull()).drop("_halo")


def session_health(frames: DataFrame, late_after_s: float = 10.0) -> DataFrame:
    """Per session: frames, redelivered copies, missing frame numbers,
    handless and late frames, time span and mean frame rate.

    Copies are collapsed by a partial aggregate on (session, frame), then one
    more partial aggregate per session; a hot session is pre-combined on the
    map side at both steps.
    """
    per_frame = frames.groupBy(SESSION, FRAME).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("user_id").alias("user_id"),
        F.min("ts").alias("ts"),
        F.max((F.col("left_hand").isNull() & F.col("right_hand").isNull()).cast("int")).alias("handless"),
        F.max((micros(F.col("received_at")) - micros(F.col("ts")) > F.lit(int(late_after_s * 1e6))).cast("int"))
        .alias("late"),
    )
    s = per_frame.groupBy(SESSION).agg(
        F.first("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
        (F.max(FRAME) - F.min(FRAME) + 1).alias("_span"),
        F.sum("handless").cast("long").alias("handless"),
        F.sum("late").cast("long").alias("late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    secs = (micros(F.col("last_ts")) - micros(F.col("first_ts"))) / F.lit(1e6)
    fps = F.when(secs != 0, (F.col("frames") - 1) / secs).otherwise(F.lit(0.0))
    return s.select(SESSION, "user_id", "frames", F.col("duplicates").cast("long").alias("duplicates"),
                    (F.col("_span") - F.col("frames")).alias("gaps"), "handless", "late",
                    "first_ts", "last_ts", fps.alias("fps"))


def frame_rate_latency(frames: DataFrame, window: int = 30) -> DataFrame:
    """Displayed fps over the last ``window`` frames and per-frame latency."""
    f = session_frames(frames)
    w = session_window().rowsBetween(-(window - 1), 0)
    n = F.count(F.lit(1)).over(w)
    first_end = F.first(micros(F.col("ended_at"))).over(w)
    span = (micros(F.col("ended_at")) - first_end) / F.lit(1e6)
    fps = F.when((n > 1) & (span != 0), (n - 1) / span).otherwise(F.lit(0.0))
    latency = (micros(F.col("ended_at")) - micros(F.col("started_at"))) / F.lit(1000.0)
    return f.select(SESSION, FRAME, fps.alias("fps"), latency.alias("latency_ms"))


def late_frame_audit(frames: DataFrame, allowed_delay_s: float = 10.0) -> DataFrame:
    """Sessions with frames received after a frame started more than
    ``allowed_delay_s`` later: count, largest lag (ms), first late frame.

    Per session, frames are ordered by arrival; the largest start time among
    strictly earlier arrivals is a running max over a range frame ending
    just before the current arrival time.
    """
    f = session_frames(frames).select(
        SESSION, FRAME, micros(F.col("started_at")).alias("st"), micros(F.col("received_at")).alias("rt"))
    w = Window.partitionBy(SESSION).orderBy("rt").rangeBetween(Window.unboundedPreceding, -1)
    lag = F.max("st").over(w) - F.col("st")
    flagged = f.select(SESSION, FRAME, lag.alias("lag_us")).where(
        F.col("lag_us") > F.lit(int(allowed_delay_s * 1e6)))
    return flagged.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("late_frames"),
        F.max(F.floor(F.col("lag_us") / F.lit(1000))).cast("long").alias("max_lag_ms"),
        F.min(FRAME).alias("first_late_frame"),
    )


def latency_percentiles(frames: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per signer: frame count and approximate p50 / p95 / p99 latency (ms).

    ``percentile_approx`` merges per-partition sketches, so a signer with a
    large share of all frames is summarised on the map side.
    """
    f = distinct_frames(frames).select(
        "user_id", ((micros(F.col("ended_at")) - micros(F.col("started_at"))) / F.lit(1000.0)).alias("lat"))
    q = F.percentile_approx("lat", [0.5, 0.95, 0.99], accuracy)
    return f.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "user_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def sliding_windows(vectors: DataFrame, column: str, length: int = 30) -> DataFrame:
    """For every frame with at least ``length - 1`` predecessors, the last
    ``length`` vectors of its session, oldest first (a bounded row window)."""
    w = session_window().rowsBetween(-(length - 1), 0)
    win = F.collect_list(F.col(column)).over(w)
    n = F.count(F.lit(1)).over(w)
    return vectors.select(SESSION, FRAME, win.alias("window"), n.alias("_n")).where(
        F.col("_n") == length).drop("_n")
