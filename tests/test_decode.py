from pyspark.sql import functions as F

from signlake.operators import decode
from signlake.operators import evaluate as ev
from signlake.operators.frames import session_frames

LETTERS = ["A", "B", "C"]


def _lookup(spark):
    return spark.createDataFrame([("v", i, l) for i, l in enumerate(LETTERS)],
                                 "vocab string, label_idx int, label string")


def _frames(spark, probs):
    rows = [(1, i, "v", p, None) for i, p in enumerate(probs)]
    return spark.createDataFrame(rows, "session_id long, frame_no long, vocab string, probs array<float>, key string")


def test_argmax_lowest_index_on_ties(spark):
    df = _frames(spark, [[0.4, 0.4, 0.2], None, [0.1, 0.2, 0.7]])
    out = {r.frame_no: r for r in decode.decode_predictions(df, _lookup(spark)).collect()}
    assert out[0].pred_idx == 0 and abs(out[0].conf - 0.4) < 1e-6 and out[0].gated_letter is None
    assert out[1].pred_idx is None and out[1].conf == 0.0 and out[1].letter is None
    assert out[2].letter == "C"


def _votes(spark, seq):
    """seq of (letter or None, conf) -> stable letters per frame."""
    rows = [(1, i, l, c) for i, (l, c) in enumerate(seq)]
    df = spark.createDataFrame(rows, "session_id long, frame_no long, letter string, conf double")
    v = decode.stable_vote(session_frames(df))
    return [r.stable_letter for r in v.orderBy("frame_no").collect()], v


def test_stable_vote_examples(spark):
    got, _ = _votes(spark, [("A", 1.0)] * 3 + [(None, 0.0)] * 3)
    assert got == [None, None, "A", "A", "A", None]
    got, _ = _votes(spark, [("A", 0.9), ("A", 0.9), ("A", 0.7)])
    assert got == [None, None, None]


def test_stable_changes_example(spark):
    _, v = _votes(spark, [("A", 1.0)] * 3 + [(None, 0.0)] * 3 + [("A", 1.0)] * 3)
    ch = decode.stable_changes(v).collect()
    assert [(r.frame_no, r.stable_letter) for r in ch] == [(2, "A")]


def test_route_active_model(spark):
    keys = [None, "2", None, " 2", "9", "4 ", None]
    rows = [(1, i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "session_id long, frame_no long, key string")
    out = decode.route_active_model(session_frames(df)).orderBy("frame_no").collect()
    assert [r.model for r in out] == ["kinematic", "kinematic", "raw", "raw", "raw", "raw", "angles_only"]
    assert [r.segment for r in out] == [0, 0, 1, 1, 1, 1, 2]


def test_metrics_example(spark):
    items = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "B"), ("B", "C")], "actual string, predicted string")
    m = ev.classification_metrics(items).first()
    assert (m.accuracy, m.precision_macro, m.recall_macro, m.f1_macro, m.f1_weighted) == \
        (0.5, 0.5, 0.3333, 0.3889, 0.5833)
    grid = ev.confusion_matrix(items)
    assert grid.count() == 9 and grid.agg(F.sum("n")).first()[0] == 4


def _ragged_sessions(spark):
    """Three sessions with frame gaps, null letters and runs; session 1 is long
    enough to span many small chunks, some holding a single frame."""
    import random
    rnd = random.Random(7)
    rows = []
    for sid, n in [(1, 120), (2, 9), (3, 1)]:
        frame = 0
        for _ in range(n):
            frame += rnd.choice([1, 1, 1, 2, 5, 11])
            letter = rnd.choice(["A", "A", "B", None])
            has_hand = letter is not None or rnd.random() < 0.3
            gated = letter if rnd.random() < 0.7 else None
            rows.append((sid, frame, letter, rnd.choice([0.5, 0.86, 0.95, 1.0]), gated, has_hand))
    return spark.createDataFrame(
        rows, "session_id long, frame_no long, letter string, conf double, gated_letter string, has_hand boolean")


def test_chunked_lookback_matches_whole_session(spark):
    df = _ragged_sessions(spark).cache()

    def rows(out):
        return sorted(tuple(r) for r in out.collect())

    whole = decode.stable_vote(df, chunk_frames=1 << 40)
    chunked = decode.stable_vote(df, chunk_frames=4)
    assert rows(chunked) == rows(whole)
    assert rows(decode.stable_changes(chunked, chunk_frames=3)) == rows(decode.stable_changes(whole, chunk_frames=1 << 40))
    assert rows(decode.letter_transitions(df, chunk_frames=2)) == rows(decode.letter_transitions(df, chunk_frames=1 << 40))
    assert chunked.count() == df.count()


def _route_by_hand(rows, initial="kinematic"):
    """Plain-Python model routing over (session, frame, key) rows."""
    names = dict(zip("1234", decode.MODELS))
    out = {}
    for sid in sorted({r[0] for r in rows}):
        model, seg, prev = initial, 0, initial
        for _, frame, key in sorted(r for r in rows if r[0] == sid):
            if model != prev:
                seg += 1
            out[(sid, frame)] = (model, seg)
            prev = model
            chosen = names.get((key or "").strip().upper())
            if chosen:
                model = chosen
    return out


def test_route_active_model_chunked_matches_by_hand(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for sid, n in [(1, 150), (2, 7), (3, 1)]:
        frame = 0
        for _ in range(n):
            frame += rnd.choice([1, 1, 2, 6, 13])
            rows.append((sid, frame, rnd.choice([None, None, None, "1", " 2", "3", "4 ", "9", "x"])))
    df = spark.createDataFrame(rows, "session_id long, frame_no long, key string")
    want = _route_by_hand(rows)
    for chunk in (3, 1 << 40):
        got = {(r.session_id, r.frame_no): (r.model, r.segment)
               for r in decode.route_active_model(df, chunk_frames=chunk).collect()}
        assert got == want


def test_hand_presence_events_chunked_matches_by_hand(spark):
    import random
    from signlake.operators.frames import hand_presence_events
    rnd = random.Random(5)
    hand = [(0.5, 0.5, 0.0)]
    rows, want = [], []
    for sid, n in [(1, 90), (2, 4)]:
        frame, prev = 0, False
        for _ in range(n):
            frame += rnd.choice([1, 1, 3, 9])
            has = rnd.random() < 0.5
            rows.append((sid, frame, hand if has else None, None))
            if has != prev:
                want.append((sid, frame, "found" if has else "lost"))
            prev = has
    pts = "array<struct<x:double,y:double,z:double>>"
    df = spark.createDataFrame(rows + rows[:5], f"session_id long, frame_no long, left_hand {pts}, right_hand {pts}")
    for chunk in (2, 1 << 40):
        got = sorted(tuple(r) for r in hand_presence_events(df, chunk_frames=chunk).collect())
        assert got == sorted(want)
