import os
import random
import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from signlake.operators import decode
from signlake.plans import fingerspelling as fs, live
from signlake.sources.label_maps import load_label_map, read_label_lookup, rejected_label_maps
from signlake.sources.tables import SCORED_FRAMES_SCHEMA, read_table
from signlake.streaming import jobs
from signlake.streaming.keyed_state import CHUNK, END, FrameFold, read_folds, run_folds


def _write_parts(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files named for the stream reader, in
    shuffled order, so that every file holds frames later and earlier than the next."""
    ordered = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(F.xxhash64("session_id", "frame_no"))))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:02d}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i:02d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i:02d}", src), os.path.join(folder, f"scored_frames-{i:02d}.parquet"))


def test_stream_equals_batch_with_restart(spark, small_dir):
    lookup = read_label_lookup(spark, small_dir)
    scored = read_table(spark, small_dir, "scored_frames")
    # Redelivered copies of some frames, as a live source would send them.
    with_copies = scored.unionByName(scored.where(F.col("frame_no") % 7 == 0))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = os.path.join(base, "in")
    os.makedirs(src_dir)
    stage = os.path.join(base, "stage")
    _write_parts(spark, with_copies, stage, 4)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    files = sorted(f for f in os.listdir(stage) if f.endswith(".parquet"))
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(os.path.join(stage, f), os.path.join(src_dir, f))
        stream = jobs.read_stream(spark, src_dir, "scored_frames", SCORED_FRAMES_SCHEMA, max_files=1)
        run_folds(jobs.fingerspelling_stream(stream, lookup), out, ckpt)
    spelling = read_folds(spark, out, "session_id")
    for got, want in ((jobs.confirmations(spelling).drop("text"), fs.confirm_letters(spark, small_dir)),
                      (jobs.session_texts(spelling).drop("last_frame"), fs.assemble_text(spark, small_dir))):
        got = got.select(want.columns)
        assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


class _Value:
    """A state variable in memory."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class _Map(dict):
    """A state map in memory that counts the entries it gives."""

    read = 0

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        self.read += 1
        return self[key]

    def updateValue(self, key, value):
        self[key] = value


class _Handle:
    def getValueState(self, name, schema):
        return _Value()

    def getMapState(self, name, key_schema, value_schema):
        return _Map()


class _Tally:
    """A made-up fold: every frame's running sum of what is 3 * old sum + value, modulo a prime."""

    steps = 0

    def start(self, key):
        return {"sum": 0}

    def step(self, state, row):
        self.steps += 1
        state["sum"] = (3 * state["sum"] + row.value) % 10_007
        return [(7, row.frame_no, state["sum"])]

    def snapshot(self, state):
        return [(7, -1, state["sum"])]


def _current(log):
    """What a reader of the folds sees: rows that no later fold went back before."""
    held = []
    for batch in log:
        first = batch["_from"].max()
        held = [r for r in held if r[3] < first and r[3] != END]
        held += [tuple(r) for r in batch[batch["_from"].isna()][["session_id", "frame_no", "total", "_at"]].values.tolist()]
    return sorted((r[1], r[2]) for r in held)


def _fold(batches):
    fold = FrameFold(_Tally(), ["session_id", "frame_no", "value"], "frame_no", ["session_id", "frame_no", "total"], True)
    fold.init(_Handle())
    log = []
    for batch in batches:
        frames = pd.DataFrame([(7, n, n * n % 91) for n in batch], columns=["session_id", "frame_no", "value"])
        log += fold.handleInputRows((7,), iter([frames]), None)
    return fold, log


def test_frames_in_any_order_fold_as_in_order():
    numbers = [n for n in range(5 * CHUNK) if n % 11 and not 300 < n < 900]
    _, whole = _fold([numbers])
    rng = random.Random(2)
    for size in (1, 40, 500):
        shuffled = rng.sample(numbers, len(numbers)) + rng.choices(numbers, k=50)
        _, log = _fold([shuffled[i:i + size] for i in range(0, len(shuffled), size)][:200] + [numbers])
        assert _current(log) == _current(whole)


def test_only_late_frames_go_back():
    numbers = list(range(20 * CHUNK))
    fold, _ = _fold([numbers[i:i + 64] for i in range(0, len(numbers), 64)])
    assert fold.folder.steps == len(numbers)
    before, fold.frames.read = fold.folder.steps, 0
    copies = pd.DataFrame([(7, 5, 25)], columns=["session_id", "frame_no", "value"])
    assert list(fold.handleInputRows((7,), iter([copies]), None)) == [] and fold.folder.steps == before and fold.frames.read == 1
    fold, _ = _fold([[n for n in numbers if n != 18 * CHUNK + 9], [18 * CHUNK + 9]])
    assert fold.folder.steps == len(numbers) - 1 + 2 * CHUNK


def test_streams_without_frames(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("scored_frames", "word_scores", "label_maps"):
        table = read_table(spark, small_dir, name)
        (table if name == "label_maps" else table.limit(0)).write.parquet(f"{base}/{name}.parquet")
    for stream in (jobs.stream_fingerspelling, jobs.stream_session_texts, jobs.stream_stable_letters, jobs.continuous_sentences):
        assert stream(spark, base).count() == 0


def test_stable_letter_stream_equals_batch(spark, small_dir):
    got = jobs.stream_stable_letters(spark, small_dir).select("session_id", "frame_no", "letter")
    routed = live.route_active_model(spark, small_dir).select("session_id", "frame_no", "segment")
    dec = live._decoded(spark, small_dir).join(routed, ["session_id", "frame_no"])
    voted = decode.stable_vote(dec, partition=["session_id", "segment"])
    want = decode.stable_changes(voted).select("session_id", "frame_no", F.col("stable_letter").alias("letter"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_label_maps_that_are_not_whole_objects_give_no_rows(spark):
    bodies = {"good": ' {"a": 1, "b\\"c": 2} ', "text after": '{"a": 1} xx', "null id": '{"a": 1, "b": null}', "cut": '{"a": 1, "b',
              "list": "[1]", "fraction": '{"a": 1.5}', "missing": None}
    maps = spark.createDataFrame(list(bodies.items()), "map_name string, body string")
    assert {(r.map_name, r.label, r.label_id) for r in load_label_map(maps).collect()} == {("good", "a", 1), ("good", 'b"c', 2)}
    assert {r.map_name for r in rejected_label_maps(maps).collect()} == set(bodies) - {"good"}


def test_frame_features_have_every_frame_once(spark, small_dir):
    want = read_table(spark, small_dir, "capture_frames").select("session_id", "frame_no").distinct()
    got = jobs.stream_frame_features(spark, small_dir).select("session_id", "frame_no")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_smoothing_stream_equals_batch(spark, small_dir):
    got, want = jobs.stream_smoothed_landmarks(spark, small_dir), fs.smooth_landmarks(spark, small_dir)
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = read_table(spark, small_dir, "capture_frames")
    frames.repartition(3).write.parquet(f"{folder}/capture_frames.parquet")
    want = frames.select("session_id", "frame_no").distinct()
    got = jobs.stream_frame_features(spark, folder).select("session_id", "frame_no")
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
