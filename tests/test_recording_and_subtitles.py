import datetime as dt
import os
import tempfile

from signlake.operators import sequences as seq
from signlake.plans.feature_tables import read_feature_table
from signlake.sources.tables import CAPTURE_FRAMES_SCHEMA, read_table
from signlake.streaming import training_samples as ts
from signlake.streaming.jobs import read_stream
from signlake.streaming.ordered import read_results, run_to_table

START = dt.datetime(2024, 5, 1)
HAND = [(0.01 * i, 0.5, 0.1, 0.9, 0.9) for i in range(21)]


def _frame(session, number, key=None, hand=HAND):
    at = START + dt.timedelta(milliseconds=40 * number)
    return session, number, at, "signer", key, hand, None, None, at


def _add_file(spark, rows, folder, name):
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, CAPTURE_FRAMES_SCHEMA).coalesce(1).write.parquet(f"{stage}/part")
    part = next(f for f in os.listdir(f"{stage}/part") if f.endswith(".parquet"))
    os.rename(f"{stage}/part/{part}", f"{folder}/recording_frames-{name}.parquet")


def test_late_keys_put_recorded_samples_right(spark):
    """Made-up sessions whose keys arrive after the frames that they apply to."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{base}/in"
    os.makedirs(source)

    def recorded():
        stream = ts.recorded_sample_stream(read_stream(spark, source, "recording_frames", CAPTURE_FRAMES_SCHEMA, max_files=1))
        run_to_table(stream, f"{base}/out", f"{base}/checkpoint")
        return read_results(spark, f"{base}/out", "session_id")

    frames = [_frame(1, 0, "b"), _frame(1, 1, " space "), *(_frame(1, n) for n in (2, 4, 5, 7)), _frame(1, 8, hand=None)]
    _add_file(spark, frames + frames[:4], source, "a")
    pairs = lambda df: sorted((r.frame_no, r.label) for r in df.collect())
    assert pairs(recorded()) == [(2, "B"), (4, "B"), (5, "B"), (7, "B")]
    # The label changes after frame 3, and recording stops after frame 6.
    _add_file(spark, [_frame(1, 6, "SPACE"), _frame(1, 3, "Neutral")], source, "b")
    samples = recorded()
    assert pairs(samples) == [(2, "B"), (3, "B"), (4, "Neutral"), (5, "Neutral"), (6, "Neutral")]

    found = ts.publish_samples(samples, base, f"{base}/tables").collect()
    assert sorted((r.frame_no, r.label, len(r.features)) for r in found) == [(n, label, 182) for n, label in pairs(samples)]
    raw = read_table(spark, f"{base}/tables/raw", "landmark_rows")
    ids = {r.sample_id for r in raw.collect()}
    assert raw.count() == len(ids) == 5
    for name, width in (("kinematic", 182), ("angles", 38)):
        stored = read_feature_table(spark, f"{base}/tables", name)
        assert stored.count() == 5 and len(stored.columns) == width + 3


def test_recordings_stored_as_a_folder_become_samples(spark):
    """A made-up session in a table folder of several files."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = [_frame(1, 0, "b"), _frame(1, 1, " space "), _frame(1, 2), _frame(1, 3)]
    spark.createDataFrame(frames, CAPTURE_FRAMES_SCHEMA).repartition(2).write.parquet(f"{base}/recording_frames.parquet")
    assert sorted((r.frame_no, r.label) for r in ts.stream_training_samples(spark, base).collect()) == [(2, "B"), (3, "B")]


def test_subtitles_follow_accepted_words_and_close(spark):
    """Made-up phrase scores: (top, conf, seconds, key) and the subtitle after each frame."""
    story = [("help", 0.9, 0, None, "help"), ("help", 0.9, 1, None, "help"), ("Neutral", 0.9, 2, None, "help"),
             ("please", 0.8, 3, None, "help"), ("please", 0.9, 4, None, "help please"),
             ("Neutral", 0.9, 5, " clear ", ""), ("slow", 0.95, 6, None, "slow"),
             ("Neutral", 0.5, 7, None, "slow"), ("Neutral", 0.5, 11, None, "slow"), ("Neutral", 0.5, 12, None, ""),
             ("Neutral", 0.9, 13, None, ""), ("help", 0.9, 14, None, "help")]
    rows = [(1, n, START + dt.timedelta(seconds=s), key, top, conf) for n, (top, conf, s, key, _) in enumerate(story)]
    decoded = spark.createDataFrame(rows, "session_id long, frame_no long, ts timestamp, key string, top string, conf double")
    got = seq.subtitles(decoded).orderBy("frame_no").collect()
    assert [r.subtitle for r in got] == [x[4] for x in story]
    assert [r.frame_no for r in got if r.accepted] == [0, 4, 6, 11]
    texts = lambda finished: [r.text for r in seq.continuous_sentences(decoded, finished=finished).orderBy("sentence_no").collect()]
    assert texts(False) == ["help please", "slow", "help"]
    assert texts(True) == ["help please", "slow"]


def test_spelt_words_stand_between_phrases(spark):
    """Made-up phrase scores and confirmed letters: (top, conf, key, letter) and the subtitle after each frame."""
    story = [(None, None, None, "J", "J"), (None, None, None, "O", "JO"), ("help", 0.9, None, None, "JO help"),
             ("help", 0.5, None, "A", "JO help A"), ("slow", 0.5, " space ", "L", "JO help AL"), ("slow", 0.5, None, "B", "JO help AL B"),
             ("Neutral", 0.9, None, None, "JO help AL B"), ("slow", 0.6, None, "C", "JO help AL B C"), ("slow", 0.6, "clear", None, ""),
             ("slow", 0.6, None, "D", "D"), ("slow", 0.9, None, None, "D slow")]
    rows = [(1, n, START + dt.timedelta(seconds=n), key, top, conf) for n, (top, conf, key, _, _) in enumerate(story)]
    scores = spark.createDataFrame(rows, "session_id long, frame_no long, ts timestamp, key string, top string, conf double")
    letters = spark.createDataFrame([(1, n, x[3]) for n, x in enumerate(story) if x[3]], "session_id long, frame_no long, letter string")
    got = seq.mixed_subtitles(scores, letters).orderBy("frame_no").collect()
    assert [r.subtitle for r in got] == [x[4] for x in story]
