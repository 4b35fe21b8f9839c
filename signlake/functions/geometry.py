"""Geometric feature expressions over flat landmark arrays.

Everything here builds native Column expressions, unrolled over constant
point indices, so a whole feature row is computed inside generated code with
no Python evaluation and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signlake.functions.landmarks import EPS, HAND_WIDTH, POSE_WIDTH, is_present

# Joint triplets (first, middle, last) per finger: for finger f with base
# b = 4f + 1 the joints are (0, b, b+1), (b, b+1, b+2), (b+1, b+2, b+3).
JOINT_TRIPLETS = [
    t for f in range(5) for t in (
        (0, 4 * f + 1, 4 * f + 2),
        (4 * f + 1, 4 * f + 2, 4 * f + 3),
        (4 * f + 2, 4 * f + 3, 4 * f + 4),
    )
]

# Spread f (0..3) is the angle between base->tip of finger f and of finger f+1:
# vectors p[b+3] - p[b] and p[b+7] - p[b+4] with b = 4f + 1.
SPREAD_PAIRS = [((4 * f + 1, 4 * f + 4), (4 * f + 5, 4 * f + 8)) for f in range(4)]

N_JOINTS = len(JOINT_TRIPLETS)      # 15 per hand
N_SPREADS = len(SPREAD_PAIRS)       # 4 per hand
N_ANGLES = 2 * (N_JOINTS + N_SPREADS)  # 38


def point(arr: Column, i: int) -> tuple[Column, Column, Column]:
    return arr[3 * i], arr[3 * i + 1], arr[3 * i + 2]


def sub(a, b):
    return tuple(x - y for x, y in zip(a, b))


def angle_between(u, v) -> Column:
    """Angle in radians between 3-vectors ``u`` and ``v``.

    The cosine is clamped to [-1, 1]; the angle is 0.0 when either vector is
    shorter than EPS. A null input gives null unless the other vector is
    zero-length (SQL three-valued OR makes that case 0.0).
    """
    dot = u[0] * v[0] + u[1] * v[1] + u[2] * v[2]
    uu = u[0] * u[0] + u[1] * u[1] + u[2] * u[2]
    vv = v[0] * v[0] + v[1] * v[1] + v[2] * v[2]
    return angle_from_parts(dot, uu, vv)


def angle_from_parts(dot: Column, uu: Column, vv: Column) -> Column:
    """Angle from a dot product and the two squared lengths (see ``angle_between``)."""
    nu = F.sqrt(uu)
    nv = F.sqrt(vv)
    cos = F.try_divide(dot, nu * nv)
    clamped = F.least(F.greatest(cos, F.lit(-1.0)), F.lit(1.0))
    return (F.when((nu < F.lit(EPS)) | (nv < F.lit(EPS)), F.lit(0.0))
            .when(cos.isNotNull(), F.acos(clamped)))


def _joint_vectors(hand: Column):
    for a, b, c in JOINT_TRIPLETS:
        pa, pb, pc = point(hand, a), point(hand, b), point(hand, c)
        yield sub(pa, pb), sub(pc, pb)


def _spread_vectors(hand: Column):
    for (b0, t0), (b1, t1) in SPREAD_PAIRS:
        yield sub(point(hand, t0), point(hand, b0)), sub(point(hand, t1), point(hand, b1))


def _parts(pairs) -> tuple[list[Column], list[Column], list[Column]]:
    dots, uus, vvs = [], [], []
    for u, v in pairs:
        dots.append(u[0] * v[0] + u[1] * v[1] + u[2] * v[2])
        uus.append(u[0] * u[0] + u[1] * u[1] + u[2] * u[2])
        vvs.append(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])
    return dots, uus, vvs


def angle_part_arrays(hand_pairs) -> tuple[Column, Column, Column]:
    """Dot products and squared lengths of the angle vector pairs, as three
    arrays. Computing angles in two small projections (parts, then angles)
    keeps each generated method well under the JVM's size limit."""
    dots, uus, vvs = _parts(hand_pairs)
    return F.array(*dots), F.array(*uus), F.array(*vvs)


def joint_pairs(hand: Column):
    return list(_joint_vectors(hand))


def spread_pairs(hand: Column):
    return list(_spread_vectors(hand))


def all_angle_pairs(lh: Column, rh: Column):
    """The 38 vector pairs in feature order: left joints, right joints,
    left spreads, right spreads."""
    return joint_pairs(lh) + joint_pairs(rh) + spread_pairs(lh) + spread_pairs(rh)


def angles_from_part_arrays(dots: Column, uus: Column, vvs: Column, present: list[Column]) -> Column:
    """Angles from part arrays; ``present[i]`` gates angle i (absent hand -> 0.0)."""
    return F.array(*[
        F.when(ok, angle_from_parts(dots[i], uus[i], vvs[i])).otherwise(F.lit(0.0))
        for i, ok in enumerate(present)
    ])


def hand_gates(lh_ok: Column, rh_ok: Column) -> list[Column]:
    """Presence gate of each of the 38 angles, in feature order."""
    return [lh_ok] * N_JOINTS + [rh_ok] * N_JOINTS + [lh_ok] * N_SPREADS + [rh_ok] * N_SPREADS


def centre_expr(lh: Column, rh: Column, pose: Column,
                lh_ok: Column, rh_ok: Column, pose_ok: Column) -> Column:
    """Body-anchored centre (x, y, z) as array<double>.

    Mid-shoulder (pose points 11 and 12) if the pose is present, else the
    mid-wrist if both hands are present, else the only wrist, else origin.
    """
    def mid(p, q):
        return F.array(*[(p[k] + q[k]) / F.lit(2.0) for k in range(3)])

    lw = point(lh, 0)
    rw = point(rh, 0)
    s11 = point(pose, 0)
    s12 = point(pose, 1)
    return (F.when(pose_ok, mid(s11, s12))
            .when(lh_ok & rh_ok, mid(lw, rw))
            .when(lh_ok, F.array(*lw))
            .when(rh_ok, F.array(*rw))
            .otherwise(F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))))


def centred_part(part: Column, ok: Column, centre: Column, width: int) -> list[Column]:
    """Subtract the centre from every point of a present part; an absent part
    is left as it is (zeros)."""
    return [F.when(ok, part[k] - centre[k % 3]).otherwise(part[k]) for k in range(width)]


def with_presence(df, lh: str = "lh", rh: str = "rh", pose: str = "pose"):
    """Add ``lh_ok``, ``rh_ok``, ``pose_ok`` presence flags."""
    return df.select(
        "*",
        is_present(F.col(lh), HAND_WIDTH).alias("lh_ok"),
        is_present(F.col(rh), HAND_WIDTH).alias("rh_ok"),
        is_present(F.col(pose), POSE_WIDTH).alias("pose_ok"),
    )


def degrees(c: Column) -> Column:
    return c * F.lit(180.0 / math.pi)
