"""Structured Streaming jobs over live frame tables.

Each job reads its table as a file stream with a declared schema and writes
through a checkpoint, so a restart resumes without loss or duplicates, in
whatever order frames arrive. The ``(spark, tables_dir)`` functions run the stream over the
available input, writing below the shared folder, and return the output
table; the building blocks take explicit paths for production use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import folds
from signlake.operators.decode import decode_predictions
from signlake.operators.frames import FRAME, SESSION, micros
from signlake.plans.fingerspelling import raw_hands
from signlake.session import fresh_subdir
from signlake.sources.label_maps import read_label_lookup
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA, SCORED_FRAMES_SCHEMA, WORD_SCORES_SCHEMA
from signlake.streaming.keyed_state import END, fold_stream, read_folds, run_folds
from signlake.streaming.ordered import run_to_table


def read_stream(spark: SparkSession, source: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of the table ``name`` below ``source``.

    The table is one or more Parquet files named ``<name>*.parquet``, or folders
    of that name whose files have names of their own."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{source}/{name}*.parquet")


def stable_letter_stream(scored: DataFrame, lookup: DataFrame) -> DataFrame:
    """Scored-frame stream -> stable letter changes with model and fps."""
    dec = decode_predictions(scored, lookup, keep=[SESSION, FRAME, "key", "ended_at"])
    rows = dec.select(SESSION, FRAME, "letter", "conf", "key", micros(F.col("ended_at")).alias("ended_us"))
    return fold_stream(rows, SESSION, FRAME, folds.StableLetterFold(), folds.STABLE_LETTER_SCHEMA)


def fingerspelling_stream(scored: DataFrame, lookup: DataFrame, hold: int = 15) -> DataFrame:
    """Scored-frame stream -> letter confirmations, and each session's text so far."""
    dec = decode_predictions(scored, lookup, keep=[SESSION, FRAME, "key", "probs"])
    rows = dec.select(SESSION, FRAME, "gated_letter", F.col("probs").isNotNull().alias("has_hand"), "key")
    return fold_stream(rows, SESSION, FRAME, folds.SpellingFold(hold), folds.SPELLING_SCHEMA, running=True)


def confirmations(spelling: DataFrame) -> DataFrame:
    """The confirmed letters among the results of ``fingerspelling_stream``."""
    return spelling.where(F.col("_at") < END).select(SESSION, FRAME, "letter", "word", "text")


def session_texts(spelling: DataFrame) -> DataFrame:
    """Each session's text among the results of ``fingerspelling_stream``, one row per session."""
    return spelling.where(F.col("_at") == END).select(SESSION, "sentence", "word", "text", "confirmed", F.col(FRAME).alias("last_frame"))


def sentence_stream(words: DataFrame, lookup: DataFrame) -> DataFrame:
    """Word-score stream -> sentences, each session's last one as far as it goes."""
    dec = decode_predictions(words, lookup, 0.0, keep=[SESSION, FRAME, "key", "ts"])
    rows = dec.select(SESSION, FRAME, F.col("letter").alias("top"), "conf", "key", micros(F.col("ts")).alias("ts_us"))
    return fold_stream(rows, SESSION, FRAME, folds.SentenceFold(), folds.SENTENCE_EVENT_SCHEMA, running=True)


def smoothing_stream(frames: DataFrame) -> DataFrame:
    """Detection-frame stream -> every frame's hands, smoothed as in a recorded session."""
    return fold_stream(raw_hands(frames), SESSION, FRAME, folds.LandmarkSmoother(), folds.SMOOTH_SCHEMA)


def frame_feature_stream(frames: DataFrame) -> DataFrame:
    """Detection-frame stream -> one kinematic feature row per delivered frame.

    Redelivered frames give equal rows; readers keep one per session and frame,
    so no frame is ever too late."""
    from signlake.plans.live import live_feature_frames
    return live_feature_frames(frames, [SESSION, FRAME, "user_id", "ts"])


def _replay(stream: DataFrame, purpose: str) -> DataFrame:
    """Fold the available frames and return the results that hold."""
    base = fresh_subdir(stream.sparkSession, purpose)
    run_folds(stream, f"{base}/log", f"{base}/checkpoint")
    return read_folds(stream.sparkSession, f"{base}/log", SESSION)


def stream_stable_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_stream(spark, data_dir, "scored_frames", SCORED_FRAMES_SCHEMA)
    return _replay(stable_letter_stream(src, read_label_lookup(spark, data_dir)), "stable-letters").drop("_at")


def _spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_stream(spark, data_dir, "scored_frames", SCORED_FRAMES_SCHEMA)
    return _replay(fingerspelling_stream(src, read_label_lookup(spark, data_dir)), "fingerspelling")


def stream_fingerspelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every confirmed letter with the text after it; ``stream_session_texts`` reads the texts from the same log."""
    return confirmations(_spelling(spark, data_dir))


def stream_session_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fingerspelling session's current text, one row per session."""
    return session_texts(_spelling(spark, data_dir))


def continuous_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sentences of the signing sessions, numbered from one."""
    src = read_stream(spark, data_dir, "word_scores", WORD_SCORES_SCHEMA)
    return _replay(sentence_stream(src, read_label_lookup(spark, data_dir)), "sentences").drop("_at", "closed")


def stream_smoothed_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed hands of all live frames."""
    src = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    return _replay(smoothing_stream(src), "smoothed-landmarks").drop("_at")


def stream_frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    src = read_stream(spark, data_dir, "capture_frames", CAPTURE_FRAMES_SCHEMA)
    base = fresh_subdir(spark, "frame-features")
    run_to_table(frame_feature_stream(src), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").dropDuplicates([SESSION, FRAME])


def stream_letter_recognition(spark: SparkSession, data_dir: str, feature_set: str = "angles_only") -> DataFrame:
    """Train a letter model on the raw table, then score the live detection
    stream with it and decode stable letter changes per session."""
    from signlake.streaming.recognition import recognise
    return recognise(spark, data_dir, feature_set)
