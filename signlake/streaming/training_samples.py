"""Turn running recording sessions into labelled training samples and their feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signlake.operators import ingest as ing
from signlake.operators.frames import FRAME, SESSION
from signlake.plans.feature_tables import write_feature_tables
from signlake.plans.ingest import add_samples, report
from signlake.session import fresh_subdir
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA, read_table
from signlake.streaming.jobs import read_stream
from signlake.streaming.ordered import SessionStream, read_results, run_to_table


def recorded_sample_stream(frames: DataFrame) -> SessionStream:
    """Detection-frame stream -> the samples recorded so far in each session.

    A key that arrives late changes which frames count and under which label;
    the session's samples are then worked out again."""
    return SessionStream(frames.drop("received_at"), SESSION,
                         lambda sessions: ing.capture_labelled_samples(sessions).drop("frames_so_far"))


def publish_samples(samples: DataFrame, data_dir: str, out: str) -> DataFrame:
    """Store the samples as a raw landmark table with new ids and build its
    kinematic and angles-only tables, all below ``out``.

    Every publication is a whole, consistent set in a folder of its own, so a
    sample is there once, however often the stream was restarted. Returns the
    samples' features by session and frame."""
    stored = add_samples(samples, data_dir, f"{out}/raw")
    features = write_feature_tables(read_table(samples.sparkSession, f"{out}/raw", "landmark_rows"), out)
    report(stored.groupBy("label").count(), "recorded samples")
    vectors = features.select("sample_id", F.concat("cn", "angles").alias("features"))
    return stored.select("sample_id", SESSION, FRAME, "label", "user_id").join(vectors, "sample_id").drop("sample_id")


def stream_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recording sessions through the stream and publish their samples."""
    base = fresh_subdir(spark, "training-samples")
    frames = read_stream(spark, data_dir, "recording_frames", CAPTURE_FRAMES_SCHEMA)
    run_to_table(recorded_sample_stream(frames), f"{base}/stream", f"{base}/checkpoint")
    return publish_samples(read_results(spark, f"{base}/stream", SESSION), data_dir, f"{base}/tables")
