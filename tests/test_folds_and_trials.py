import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from signlake.operators import folds, prepare as prep, sequences as seq
from signlake.plans.fingerspelling import bounding_boxes, confirmed_letters, final_texts, raw_hands
from signlake.sources.tables import read_table


def _letters(spark, seq_, keys=None):
    keys = keys or {}
    rows = [(1, i, l, l is not None or h, keys.get(i)) for i, (l, h) in enumerate(seq_)]
    return spark.createDataFrame(rows, "session_id long, frame_no long, gated_letter string, has_hand boolean, "
                                       "key string")


def _run(spark, seq_, keys=None):
    df = _letters(spark, seq_, keys)
    conf = [(r.frame_no, r.letter) for r in confirmed_letters(df).orderBy("frame_no").collect()]
    text = final_texts(df).first()
    return conf, text


def test_confirm_examples(spark):
    conf, _ = _run(spark, [("A", True)] * 15 + [("B", True)] * 20)
    assert conf == [(14, "A"), (34, "B")]
    conf, _ = _run(spark, [("A", True)] * 14 + [(None, False)] + [("A", True)] * 14)
    assert conf == []
    conf, _ = _run(spark, [("A", True)] * 15 + [(None, False)] * 30 + [("A", True)] * 15)
    assert conf == [(14, "A")]
    conf, text = _run(spark, [("A", True)] * 35, {30: "BACKSPACE"})
    assert conf == [(14, "A"), (34, "A")] and text.text == "A"


def test_runs_confirm_as_single_frames_do(spark):
    rng = random.Random(6)
    rows = []
    for session in range(12):
        number = 0
        while number < 900:
            letter, hand = rng.choice([("A", True), ("B", True), ("A", True), (None, True), (None, False)])
            for _ in range(rng.choice([1, 3, 14, 15, 16, 20, 21, 35, 60])):
                key = rng.choice(["SPACE", "backspace", " CLEAR", "x"]) if rng.random() < 0.03 else None
                rows += [(session, number, letter, hand, key)] * rng.choice([1, 1, 1, 2])
                number += rng.choice([1, 1, 1, 5])
    frames = spark.createDataFrame(rows, "session_id long, frame_no long, gated_letter string, has_hand boolean, key string")
    for emit, schema in (("confirmations", folds.CONFIRM_SCHEMA), ("final", folds.FINAL_TEXT_SCHEMA)):
        want = folds.keyed_fold(frames, ["session_id"], "frame_no", folds.LetterConfirmer(emit=emit), schema)
        folder = folds.RunConfirmer(emit=emit)
        for chunk in (100, 65_536):
            runs = folds.letter_runs(frames, folder.first, chunk)
            got = folds.keyed_fold(runs, ["session_id"], "frame_no", folder, schema)
            assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    assert runs.count() < frames.count() / 5


def test_backspace_drops_last_word():
    s = {"key": 1, "buf": [], "cool": 0, "last": None, "word": "", "sentence": "AB CD ", "n": 0}
    folds.LetterConfirmer.apply_key(s, "BACKSPACE")
    assert s["sentence"] == "AB "


def test_smoothing_example(spark):
    xs = [0.50, 0.54, 0.80, None, 0.78]
    rows = []
    for i, x in enumerate(xs):
        pts = None if x is None else [[x, 0.5, 0.0, 0.0, 0.0]] * 21
        rows.append((1, i, pts, None))
    pt = "array<struct<x:float,y:float,z:float,visibility:float,presence:float>>"
    df = spark.createDataFrame(rows, f"session_id long, frame_no long, left_hand {pt}, right_hand {pt}")
    from signlake.plans.fingerspelling import smoothed_hands
    out = smoothed_hands(df).orderBy("frame_no").collect()
    got = [None if r.lh_smooth is None else r.lh_smooth[0] for r in out]
    assert got[0] == pytest.approx(0.5) and got[1] == pytest.approx(0.514) and got[2] == pytest.approx(0.8)
    assert got[3] is None and got[4] == pytest.approx(0.78)
    box = bounding_boxes(spark.createDataFrame(
        [(1, 0, [0.25, 0.5, 0.0] + [0.5, 1.0, 0.0] * 20, None)],
        "session_id long, frame_no long, lh_smooth array<double>, rh_smooth array<double>")).first()
    assert (box.side_label, box.x0, box.x1, box.y0, box.y1) == ("Right", 148, 332, 228, 480)


def test_segments_smooth_as_whole_sessions_do(spark, small_dir):
    hands = raw_hands(read_table(spark, small_dir, "capture_frames")).where("session_id % 3 = 0")
    want = folds.keyed_fold(hands, ["session_id"], "frame_no", folds.LandmarkSmoother(), folds.SMOOTH_SCHEMA)
    for chunk in (50, 65_536):
        segments = folds.presence_segments(hands, chunk)
        assert segments.select("session_id", "segment").distinct().count() > 2 * hands.select("session_id").distinct().count()
        got = folds.keyed_fold(segments, ["session_id", "segment"], "frame_no", folds.LandmarkSmoother(), folds.SMOOTH_SCHEMA)
        assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_split_counts_and_determinism(spark):
    rows = [(i, "A") for i in range(100)] + [(1000 + i, "B") for i in range(7)]
    df = spark.createDataFrame(rows, "sample_id long, label string")
    s1 = prep.stratified_split(df, 42)
    counts = {(r.label, r.split): r["count"] for r in s1.groupBy("label", "split").count().collect()}
    assert (counts[("A", "train")], counts[("A", "validation")], counts[("A", "test")]) == (70, 15, 15)
    assert counts[("B", "test")] == 1
    s2 = prep.stratified_split(df.repartition(5).orderBy(F.rand(3)), 42)
    assert s1.exceptAll(s2).count() == 0


def test_clean_and_encode(spark):
    # Made-up labels with whitespace of several kinds.
    df = spark.createDataFrame([(1, " a "), (2, None), (3, "\t"), (4, "B"), (5, "10"), (6, "2"), (7, "A ")],
                               "sample_id long, label string")
    clean = prep.clean_labels(df)
    assert sorted(r.label for r in clean.collect()) == ["10", "2", "A", "B", "a"]
    enc = {r.label: r.label_id for r in prep.encode_labels(clean).collect()}
    assert enc["10"] < enc["2"] < enc["A"] < enc["B"] < enc["a"]


def test_standardize_stats(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    st = {r.idx: r for r in prep.standardize_stats(df).collect()}
    assert st[0].mean == pytest.approx(2.0) and st[0].scale == pytest.approx((2 / 3) ** 0.5)
    assert st[1].scale == 1.0


def test_resample_example(spark):
    df = spark.createDataFrame([(1, "x", 2, [[0.0], [10.0]])], "clip_id long, label string, n_frames int, "
                                                                 "frames array<array<double>>")
    out = seq.resample_clips(df, 5).first().frames
    assert [f[0] for f in out] == pytest.approx([0.0, 2.5, 5.0, 7.5, 10.0])


def test_augment_laws(spark):
    frames = [[float(i)] for i in range(30)]
    df = spark.createDataFrame([(c, "x", frames) for c in range(20)], "clip_id long, label string, "
                                                                       "frames array<array<double>>")
    out = seq.augment_speed(df, 42).collect()
    assert len(out) == 60
    for r in out:
        src = [f[0] for f in r.frames]
        assert len(src) == 30 and src == sorted(src)
        if r.variant > 0:
            assert len(set(src)) in (27, 28)


def test_spot_words_example(spark):
    tops = ["HELP", "HELP", "PLEASE", "Neutral", "PLEASE"]
    rows = [(1, i + 1, t, 0.9) for i, t in enumerate(tops)]
    df = spark.createDataFrame(rows, "session_id long, frame_no long, top string, conf double")
    out = [(r.frame_no, r.word) for r in seq.spot_words(df).orderBy("frame_no").collect()]
    assert out == [(1, "HELP"), (5, "PLEASE")]


def _trial_frames(spark, letters, target="A"):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(7, 1, target, 0, 30_000_000, i, t0 + dt.timedelta(seconds=i), l, 0.95 if l else 0.0)
            for i, l in enumerate(letters)]
    return spark.createDataFrame(rows, "trial_id long, session_id long, target string, t0 long, hold_us long, "
                                       "frame_no long, started_at timestamp, letter string, conf double")
