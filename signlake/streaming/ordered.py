"""Whole-session processing of live frame streams, whatever the order of arrival.

Every micro-batch puts its frames into a log and works out the sessions that it
touches anew from all their logged frames. A frame that arrives
after later ones therefore takes its place, and a redelivered one changes
nothing. Results carry the run that made them; readers see each session's
newest run. A micro-batch that is repeated after a failure makes a new run with
the same results, so restarts neither lose nor double anything.

The work itself is that of the batch jobs: joins, windows and models over whole
sessions. Folds in frame order go on from saved states instead (see
``signlake.streaming.keyed_state``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The log is stored in so many parts by session; a micro-batch reads only those it touches.
LOG_PARTS = 64


@dataclass
class SessionStream:
    """A stream of frames with the job that turns all frames of some sessions into results.

    Frames reach ``compute`` in any order and with copies; its results carry the column ``key``."""

    frames: DataFrame
    key: str
    compute: Callable[[DataFrame], DataFrame]


def _recompute(stream: SessionStream, out_path: str):
    def run(batch: DataFrame, number: int) -> None:
        spark, run_id = batch.sparkSession, f"{number:012d}-{uuid.uuid4().hex}"
        part = F.pmod(F.xxhash64(stream.key), F.lit(LOG_PARTS)).cast("int")
        logged = batch.withColumns({"_run": F.lit(run_id), "_part": part})
        logged.write.mode("append").partitionBy("_part").parquet(f"{out_path}/frames")
        log = spark.read.schema(logged.schema).parquet(f"{out_path}/frames")
        touched = log.where(F.col("_run") == run_id).select(stream.key, "_part").distinct()
        parts = [r[0] for r in touched.select("_part").distinct().collect()]  # LOG_PARTS at most
        frames = log.where(F.col("_part").isin(parts)).drop("_run", "_part").join(touched.select(stream.key), stream.key, "left_semi")
        stream.compute(frames).withColumn("_run", F.lit(run_id)).write.mode("append").parquet(f"{out_path}/results")
        touched.select(F.col(stream.key).alias("_key"), F.lit(run_id).alias("_run")).write.mode("append").parquet(f"{out_path}/runs")
    return run


def read_results(spark: SparkSession, out_path: str, key: str) -> DataFrame:
    """The rows of each session's newest run."""
    newest = spark.read.parquet(f"{out_path}/runs").groupBy("_key").agg(F.max("_run").alias("_newest"))
    rows = spark.read.parquet(f"{out_path}/results")
    return rows.join(newest, (rows[key] == newest["_key"]) & (rows["_run"] == newest["_newest"]), "left_semi").drop("_run")


def run_to_table(stream: DataFrame | SessionStream, out_path: str, checkpoint: str, available_now: bool = True):
    """Run a stream into Parquet with a checkpoint until the available input is processed.

    Plain streams append rows exactly once; of a session stream, read the
    results with ``read_results``."""
    if isinstance(stream, SessionStream):
        w = stream.frames.writeStream.foreachBatch(_recompute(stream, out_path)).option("checkpointLocation", checkpoint)
    else:
        w = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    q = w.start()
    q.awaitTermination()
    return q
