import math

import pytest
from pyspark.sql import functions as F

from signlake.functions.geometry import angle_between
from signlake.operators import features as feat


def _hand_fan():
    """Five straight fingers fanning out from the wrist, 30 degrees apart."""
    pts = [(0.0, 0.0, 0.0)]
    for f in range(5):
        a = math.radians(30 * f)
        for k in range(1, 5):
            pts.append((k * math.cos(a), k * math.sin(a), 0.0))
    return [c for p in pts for c in p]


def test_angle_between_cases(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0, 0.0, 1.0, 0.0), (1.0, 0.0, 0.0, -2.0, 0.0, 0.0),
                                (1.0, 0.0, 0.0, 3.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
                                (None, 0.0, 0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 1.0, 0.0, 0.0)],
                               "a double, b double, c double, d double, e double, f double")
    out = df.select(angle_between((F.col("a"), F.col("b"), F.col("c")), (F.col("d"), F.col("e"), F.col("f")))
                    .alias("g")).collect()
    got = [r.g for r in out]
    assert got[0] == pytest.approx(math.pi / 2)
    assert got[1] == pytest.approx(math.pi)
    assert got[2] == pytest.approx(0.0)
    assert got[3] == 0.0
    assert got[4] == 0.0          # null input but the other vector is zero
    assert got[5] is None         # null input and a real other vector


def _samples(spark, rows):
    return spark.createDataFrame(rows, "sample_id long, label string, lh array<double>, rh array<double>, "
                                       "pose array<double>")


def test_fan_angles(spark):
    hand = _hand_fan()
    df = _samples(spark, [(1, "A", hand, [0.0] * 63, [0.0] * 18)])
    j = feat.joint_angles(df).first()
    s = feat.spread_angles(df).first()
    assert all(a == pytest.approx(math.pi, abs=1e-6) for a in j.lh_joints[1:])
    assert j.rh_joints == [0.0] * 15
    assert all(a == pytest.approx(math.pi / 6, abs=1e-9) for a in s.lh_spreads)
    a = feat.angle_features(df).first().angles
    assert len(a) == 38 and all(0 <= v <= math.pi + 1e-12 for v in a)


def test_angles_invariant_under_translation_and_scale(spark):
    import random
    rnd = random.Random(7)
    hand = [rnd.uniform(0, 1) for _ in range(63)]
    moved = [(v * 2.5) + (0.3 if i % 3 == 0 else -0.1) for i, v in enumerate(hand)]
    df = _samples(spark, [(1, "A", hand, hand, [0.0] * 18), (2, "A", moved, moved, [0.0] * 18)])
    rows = {r.sample_id: r.angles for r in feat.angle_features(df).collect()}
    assert rows[1] == pytest.approx(rows[2], abs=1e-9)


def test_centring_cases(spark):
    lh = [1.0, 1.0, 0.0] + [3.0, 2.0, 0.0] * 20
    pose = [0.4, 0.5, 0.0, 0.6, 0.5, 0.0] + [0.0] * 12
    df = _samples(spark, [(1, "A", lh, [0.0] * 63, [0.0] * 18), (2, "B", [0.0] * 63, [0.0] * 63, pose),
                          (3, "C", [0.0] * 63, [0.0] * 63, [0.0] * 18)])
    k = {r.sample_id: r for r in feat.kinematic_columns(df, ["sample_id"]).collect()}
    assert k[1].cn[:6] == pytest.approx([0.0, 0.0, 0.0, 1.0, 0.5, 0.0])
    assert k[1].cn[63:] == [0.0] * 81
    assert k[2].cn[126:132] == pytest.approx([-0.2, 0.0, 0.0, 0.2, 0.0, 0.0])
    assert k[2].cn[132:135] == pytest.approx([-1.0, -1.0, 0.0])
    assert k[3].cn == [0.0] * 144 and k[3].angles == [0.0] * 38
    c = {r.sample_id: r for r in feat.center_landmarks(df).collect()}
    assert c[2].centre == pytest.approx([0.5, 0.5, 0.0])
    assert c[3].scale is None


def test_null_cell_leaves_row_unscaled(spark):
    lh = [0.5] * 63
    lh[10] = None
    df = _samples(spark, [(1, "A", lh, [0.0] * 63, [0.0] * 18)])
    c = feat.center_landmarks(df).first()
    assert c.scale is None
    assert c.centred[10] is None


def test_featurize_widths(spark):
    df = _samples(spark, [(1, "A", _hand_fan(), [0.0] * 63, [0.0] * 18)])
    for name, width in feat.FEATURE_WIDTHS.items():
        assert len(feat.featurize(df, name).first().features) == width
    with pytest.raises(ValueError):
        feat.featurize(df, "nope")


def test_pack_round_trip(spark, small_dir):
    from signlake.sources.tables import read_table
    raw = read_table(spark, small_dir, "landmark_rows")
    back = feat.unpack_landmark_columns(feat.pack_landmark_columns(raw))
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
