"""Feature operators over landmark samples.

Inputs are DataFrames with ``lh``, ``rh`` (63 doubles) and ``pose`` (18
doubles) array columns, NaN already turned into null (see ``landmark_arrays``).
All operators are narrow projections: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signlake.functions import geometry as G
from signlake.functions.landmarks import (
    EPS, coordinate_columns, hand_columns,
    pack, pack_keep_nan, pose_columns, unpack, zeros,
)

META = ["sample_id", "label", "source", "user_id"]

# Widths of the named feature sets.
FEATURE_WIDTHS = {"source_kaggle": 126, "raw": 144, "kinematic": 182, "angles_only": 38}

# Names of the 38 angle columns of the stored angles table.
ANGLE_NAMES = ([f"lh_angle_{i}" for i in range(15)] + [f"rh_angle_{i}" for i in range(15)]
               + [f"lh_spread_{i}" for i in range(4)] + [f"rh_spread_{i}" for i in range(4)])


def landmark_arrays(wide: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wide raw table -> ``keep`` columns plus lh, rh, pose arrays, NaN as null."""
    keep = [c for c in (META if keep is None else keep) if c in wide.columns]
    return wide.select(
        *keep,
        pack(hand_columns("lh")).alias("lh"),
        pack(hand_columns("rh")).alias("rh"),
        pack(pose_columns()).alias("pose"),
    )


def pack_landmark_columns(wide: DataFrame) -> DataFrame:
    """Wide raw table -> one row per sample with three coordinate arrays.

    Lossless: null cells stay null and NaN stays NaN; see ``unpack_landmark_columns``.
    """
    meta = [c for c in wide.columns if c not in set(coordinate_columns())]
    return wide.select(
        *meta,
        pack_keep_nan(hand_columns("lh")).alias("lh"),
        pack_keep_nan(hand_columns("rh")).alias("rh"),
        pack_keep_nan(pose_columns()).alias("pose"),
    )


def unpack_landmark_columns(packed: DataFrame) -> DataFrame:
    """Inverse of ``pack_landmark_columns``: arrays back to the 144 wide columns."""
    meta = [c for c in packed.columns if c not in ("lh", "rh", "pose")]
    return packed.select(
        *meta,
        *unpack("lh", hand_columns("lh")),
        *unpack("rh", hand_columns("rh")),
        *unpack("pose", pose_columns()),
    )


def _presence(df: DataFrame) -> DataFrame:
    return G.with_presence(df)


def _staged(arr: Column, n: int) -> Column:
    """A whole-array copy that marks a stage boundary.

    Catalyst inlines a freshly built array into every consumer that reads its
    elements, which would fuse all stages into one expression. Reading the
    stages through ``slice`` keeps each stage a separate projection.
    """
    return F.slice(arr, 1, n)


def _own_method(flag: str) -> Column:
    """The boolean column ``flag``, passed through a one-element ``exists``.

    A projection holding such an expression is compiled on its own instead of
    being fused into the whole-stage method, where the hundreds of unrolled
    angle terms would exceed the JVM's 64 KB method limit. Its expressions
    are still generated code, split across methods.
    """
    return F.exists(F.array(F.col(flag)), lambda x: x)


def _angles_staged(p: DataFrame, carry: list, specs, name: str = "angles") -> DataFrame:
    """Angles from a constant table of point-index quadruples, in three
    generated stages: difference vectors, dot products and squared lengths,
    then the gated angles.

    ``specs`` lists (hand column, quadruples, presence column); a quadruple
    (u_from, u_to, v_from, v_to) gives vectors p[u_to] - p[u_from] and
    p[v_to] - p[v_from].
    """
    us, vs, gates = [], [], []
    for hand, quads, ok in specs:
        h = F.col(hand)
        for a, b, c, d in quads:
            us.extend(h[3 * b + k] - h[3 * a + k] for k in range(3))
            vs.extend(h[3 * d + k] - h[3 * c + k] for k in range(3))
            gates.append(ok)
    n = len(gates)
    gate_names = list(dict.fromkeys(gates))
    first, rest = gate_names[0], gate_names[1:]
    vec = p.select(*carry, _own_method(first).alias(first), *rest,
                   _staged(F.array(*us), 3 * n).alias("_u"), _staged(F.array(*vs), 3 * n).alias("_v"))
    U, V = F.col("_u"), F.col("_v")

    def dot(a, b, i):
        return a[3 * i] * b[3 * i] + a[3 * i + 1] * b[3 * i + 1] + a[3 * i + 2] * b[3 * i + 2]

    parts = vec.select(
        *carry, _own_method(first).alias(first), *rest,
        _staged(F.array(*[dot(U, V, i) for i in range(n)]), n).alias("_dot"),
        _staged(F.array(*[dot(U, U, i) for i in range(n)]), n).alias("_uu"),
        _staged(F.array(*[dot(V, V, i) for i in range(n)]), n).alias("_vv"),
    )
    angles = G.angles_from_part_arrays(F.col("_dot"), F.col("_uu"), F.col("_vv"), [F.col(g) for g in gates])
    out = parts.select(*carry, angles.alias(name), _own_method(first).alias("_own"))
    return out.drop("_own")


def _joint_quads():
    return [(b, a, b, c) for a, b, c in G.JOINT_TRIPLETS]


def _spread_quads():
    return [(b0, t0, b1, t1) for (b0, t0), (b1, t1) in G.SPREAD_PAIRS]


def _all_specs():
    return [("lh", _joint_quads(), "lh_ok"), ("rh", _joint_quads(), "rh_ok"),
            ("lh", _spread_quads(), "lh_ok"), ("rh", _spread_quads(), "rh_ok")]


def joint_angles(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """15 interior finger-joint angles per hand (radians)."""
    keys = keys or ["sample_id"]
    p = _presence(samples)
    specs = [("lh", _joint_quads(), "lh_ok"), ("rh", _joint_quads(), "rh_ok")]
    a = _angles_staged(p, keys, specs, "_a")
    return a.select(*keys, F.slice("_a", 1, G.N_JOINTS).alias("lh_joints"),
                    F.slice("_a", G.N_JOINTS + 1, G.N_JOINTS).alias("rh_joints"))


def spread_angles(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """4 angles between neighbouring fingers per hand (radians)."""
    keys = keys or ["sample_id"]
    p = _presence(samples)
    specs = [("lh", _spread_quads(), "lh_ok"), ("rh", _spread_quads(), "rh_ok")]
    a = _angles_staged(p, keys, specs, "_a")
    return a.select(*keys, F.slice("_a", 1, G.N_SPREADS).alias("lh_spreads"),
                    F.slice("_a", G.N_SPREADS + 1, G.N_SPREADS).alias("rh_spreads"))


def angle_features(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The 38-value angles-only vector from the raw hands; pose is not used."""
    keys = keys or ["sample_id", "label"]
    p = _presence(samples)
    return _angles_staged(p, keys, _all_specs())


def _centred_stage(p: DataFrame, keys: list[str]) -> DataFrame:
    """Presence-flagged samples -> keys, hands, centre and centred 144 values.

    Element-wise work over the arrays uses ``transform`` so that the generated
    code stays small; the centre itself is one short expression.
    """
    with_centre = p.select(
        *keys, "lh", "rh", "pose", "lh_ok", "rh_ok", "pose_ok",
        G.centre_expr(F.col("lh"), F.col("rh"), F.col("pose"),
                      F.col("lh_ok"), F.col("rh_ok"), F.col("pose_ok")).alias("centre"),
    )

    def shift(part: str, ok: str):
        moved = F.transform(part, lambda v, i: v - F.col("centre")[i % 3])
        return F.when(F.col(ok), moved).otherwise(F.col(part))

    centred = F.concat(shift("lh", "lh_ok"), shift("rh", "rh_ok"), shift("pose", "pose_ok"))
    return with_centre.select(*keys, "lh", "rh", "lh_ok", "rh_ok", "centre", centred.alias("centred"))


def _scale_expr(centred: str = "centred"):
    """Largest absolute centred value if it exceeds EPS and no value is null."""
    big = F.array_max(F.transform(centred, lambda v: F.abs(v)))
    has_null = F.exists(centred, lambda v: v.isNull())
    return F.when(~has_null & (big > F.lit(EPS)), big)


def center_landmarks(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Translate present parts to the body-anchored centre; report the scale
    (largest absolute centred value) normalisation would divide by."""
    keys = keys or ["sample_id"]
    c = _centred_stage(_presence(samples), keys)
    return c.select(*keys, "centre", "centred", _scale_expr().alias("scale"))


def kinematic_columns(samples: DataFrame, keys: list[str]) -> DataFrame:
    """keys + ``cn`` (144 centred, scaled values) + ``angles`` (38)."""
    c = _centred_stage(_presence(samples), keys)
    scaled = c.select(*keys, "lh", "rh", "lh_ok", "rh_ok", "centred", _scale_expr().alias("scale"))
    cn = F.when(F.col("scale").isNull(), F.col("centred")).otherwise(
        F.transform("centred", lambda v: v / F.col("scale")))
    with_cn = scaled.select(*keys, "lh", "rh", "lh_ok", "rh_ok", cn.alias("cn"))
    return _angles_staged(with_cn, keys + ["cn"], _all_specs())


def kinematic_vector(samples: DataFrame, keys: list[str]) -> DataFrame:
    """keys + ``features``: the 182-value kinematic vector (cn then angles)."""
    k = kinematic_columns(samples, keys)
    return k.select(*keys, F.concat("cn", "angles").alias("features"))


def featurize(samples: DataFrame, feature_set: str, keys: list[str] | None = None) -> DataFrame:
    """Named feature vector of declared width, shared by training and scoring.

    ``source_kaggle`` (126: lh, rh), ``raw`` (144: lh, rh, pose),
    ``kinematic`` (182) and ``angles_only`` (38). Unknown names are an error.
    """
    if feature_set not in FEATURE_WIDTHS:
        raise ValueError(f"unknown feature set {feature_set!r}; known: {sorted(FEATURE_WIDTHS)}")
    keys = keys or ["sample_id", "label"]
    if feature_set == "source_kaggle":
        out = samples.select(*keys, F.concat("lh", "rh").alias("features"))
    elif feature_set == "raw":
        out = samples.select(*keys, F.concat("lh", "rh", "pose").alias("features"))
    elif feature_set == "kinematic":
        out = kinematic_vector(samples, keys)
    else:
        out = angle_features(samples, keys).withColumnRenamed("angles", "features")
    return out.select(*keys, F.lit(feature_set).alias("feature_set"), "features")


def kinematic_wide(kin: DataFrame, meta: list[str]) -> DataFrame:
    """``cn`` / ``angles`` arrays -> the stored 185-column kinematic layout."""
    cn_names = [f"cn_{c}" for c in coordinate_columns()]
    return kin.select(*meta, *unpack("cn", cn_names), *unpack("angles", ANGLE_NAMES))


def angles_wide(kin: DataFrame, meta: list[str]) -> DataFrame:
    """``angles`` array -> the stored 41-column angles-only layout."""
    return kin.select(*meta, *unpack("angles", ANGLE_NAMES))
