"""Fold live frames in frame order with Spark's keyed state, whatever the order of arrival.

A session's state holds where its fold stands, its frames in chunks, and the
fold's state at the start of each chunk. New frames that follow the last one
go on from where the fold stands. A late frame takes its place: the fold goes
back to the start of that frame's chunk and repeats what follows. A frame
that was there before changes nothing. So the work of a micro-batch is that of
its new frames and of those after the earliest late one.

Results are appended to a log. Every time a session is folded, its first new frame
is noted too: what earlier micro-batches said from that frame on is out of date,
and readers leave it out. A micro-batch that is repeated after a failure replaces
its first attempt in the same way.
"""

from __future__ import annotations

import json
import uuid
from collections import namedtuple
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

#: Frames (by number) whose rows are kept in one state entry.
CHUNK = 256
#: The place of running results, which every later fold of their session replaces.
END = (1 << 63) - 1
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FrameFold(StatefulProcessor):
    """Runs one of the folds of ``signlake.operators.folds`` over each session's frames.

    ``columns`` are those of the frames, ``order`` the one that counts them. With
    ``running``, every fold also gives the session's result so far."""

    def __init__(self, folder, columns: list[str], order: str, names: list[str], running: bool):
        self.folder, self.columns, self.order, self.names, self.running = folder, columns, order, names, running

    def init(self, handle) -> None:
        self.stand = handle.getValueState("stand", "last long, state string")
        self.frames = handle.getMapState("frames", "chunk long", "rows string")
        self.starts = handle.getMapState("starts", "chunk long", "state string")

    def close(self) -> None:
        pass

    def _add(self, batches: Iterator[pd.DataFrame]) -> list[list]:
        """Keep the frames that are new; returns them in order."""
        at, arrived, new = self.columns.index(self.order), {}, []
        for batch in batches:
            for row in batch[self.columns].astype(object).where(batch[self.columns].notna(), None).values.tolist():
                arrived.setdefault(row[at] // CHUNK, {}).setdefault(row[at], row)
        for chunk, rows in arrived.items():
            known = self._rows(chunk)
            fresh = [row for number, row in rows.items() if number not in known]
            if fresh:
                self.frames.updateValue((chunk,), (json.dumps([*known.values(), *fresh], default=list),))
                new += fresh
        return sorted(new, key=lambda row: row[at])

    def _rows(self, chunk: int) -> dict[int, list]:
        stored = self.frames.getValue((chunk,)) if self.frames.containsKey((chunk,)) else None
        return {row[self.columns.index(self.order)]: row for row in json.loads(stored[0])} if stored else {}

    def _back_to(self, key: tuple, first: int) -> tuple[object, list[list]]:
        """The fold's state at the last chunk that starts no later than frame ``first``, and all frames since."""
        chunks = sorted(chunk for (chunk,) in self.frames.keys())
        known = [chunk for chunk in chunks if chunk <= first // CHUNK and self.starts.containsKey((chunk,))]
        state = json.loads(self.starts.getValue((known[-1],))[0]) if known else self.folder.start(key)
        since = [chunk for chunk in chunks if not known or chunk >= known[-1]]
        return state, [row for chunk in since for _, row in sorted(self._rows(chunk).items())]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        key = tuple(k.item() if hasattr(k, "item") else k for k in key)
        new = self._add(rows)
        if not new:
            return
        at, Row = self.columns.index(self.order), namedtuple("Row", self.columns)
        first, stand = new[0][at], self.stand.get() if self.stand.exists() else None
        if stand is None:
            state, frames = self.folder.start(key), new
        elif first > stand[0]:
            state, frames = json.loads(stand[1]), new
        else:
            state, frames = self._back_to(key, first)
        found, chunk = [], None
        for frame in frames:
            if frame[at] // CHUNK != chunk:
                chunk = frame[at] // CHUNK
                if stand is None or chunk > stand[0] // CHUNK or first <= stand[0]:
                    self.starts.updateValue((chunk,), (json.dumps(state),))
            results = self.folder.step(state, Row(*frame))
            if frame[at] >= first:
                found += [(*result, frame[at], None) for result in results]
        self.stand.update((frames[-1][at], json.dumps(state)))
        if self.running:
            found += [(*result, END, None) for result in self.folder.snapshot(state)]
        found.append((key[0], *(None for _ in self.names[1:]), None, first))
        yield pd.DataFrame(found, columns=[*self.names, "_at", "_from"], dtype=object)


def fold_stream(frames: DataFrame, key: str, order: str, folder, schema: str, running: bool = False) -> DataFrame:
    """A stream of the results of ``folder`` over each session's frames in ``order``
    order; run it with ``run_folds`` and read the results with ``read_folds``.

    ``schema`` starts with ``key``. ``running`` adds each session's result so far, such as its text."""
    names = T.StructType.fromDDL(schema).names
    processor = FrameFold(folder, frames.columns, order, names, running)
    return frames.groupBy(key).transformWithStateInPandas(processor, f"{schema}, _at long, _from long", "Update", "none")


@contextmanager
def _settings(spark: SparkSession, **values: str):
    """Session settings that a query takes over when it starts."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_folds(results: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, partitions: int | None = None):
    """Append the results of ``fold_stream`` to the log at ``out_path``.

    Stops when the available input is processed, unless told otherwise; the query
    is returned. ``partitions`` is the number of parts that sessions are dealt to,
    fixed by the first run with a checkpoint: as many as there are cores, if not given."""
    spark = results.sparkSession
    spark.createDataFrame([], T.StructType([*results.schema, T.StructField("_run", T.StringType())])).write.mode("append").parquet(out_path)

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("_run", F.lit(f"{number:012d}-{uuid.uuid4().hex}")).write.mode("append").parquet(out_path)

    writer = results.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with _settings(spark, spark__sql__streaming__stateStore__providerClass=STATE_STORE,
                   spark__sql__shuffle__partitions=str(partitions or spark.sparkContext.defaultParallelism)):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_folds(spark: SparkSession, out_path: str, key: str) -> DataFrame:
    """The results that hold now: those of each session that no later fold went back before."""
    log = spark.read.parquet(out_path)
    later = Window.partitionBy(key).orderBy(F.desc("_run")).rowsBetween(Window.unboundedPreceding, -1)
    folds = log.where("_from is not null").select(key, "_run", F.min("_from").over(later).alias("_until"))
    rows = log.where("_from is null").drop("_from")
    return rows.join(folds, [key, "_run"]).where("_until is null or _at < _until and _at < %d" % END).drop("_run", "_until")
