"""Landmark layout: column names, packing wide columns into arrays and back,
flattening detection structs, confidence gates and presence flags.

A hand is 21 points stored point-major as 63 doubles (x0, y0, z0, x1, ...).
Point 0 is the wrist, then four points each for thumb, index, middle, ring
and pinky. The pose part is body points 11-16 (shoulders, elbows, wrists) as
18 doubles. An absent part is all zeros, not null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Presence and zero-length tolerance used throughout.
EPS = 1e-9

HAND_POINTS = 21
HAND_WIDTH = 63
POSE_POINTS = (11, 12, 13, 14, 15, 16)
POSE_WIDTH = 18
AXES = ("x", "y", "z")


def hand_columns(prefix: str) -> list[str]:
    """Wide column names of one hand: ``lh_x0, lh_y0, lh_z0, ... lh_z20``."""
    return [f"{prefix}_{a}{i}" for i in range(HAND_POINTS) for a in AXES]


def pose_columns() -> list[str]:
    """Wide column names of the pose part: ``pose_x11 ... pose_z16``."""
    return [f"pose_{a}{i}" for i in POSE_POINTS for a in AXES]


def coordinate_columns() -> list[str]:
    """All 144 coordinate columns in table order: left hand, right hand, pose."""
    return hand_columns("lh") + hand_columns("rh") + pose_columns()


def external_hand_columns(side: str) -> list[str]:
    """Column names of the external two-hand layout: ``left_hand_x_0`` ..."""
    return [f"{side}_hand_{a}_{i}" for i in range(HAND_POINTS) for a in AXES]


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so that one missing-value rule applies everywhere."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def pack(cols: list[str]) -> Column:
    """Wide double columns -> one array<double>; NaN becomes null."""
    return F.array(*[nan_to_null(F.col(c)) for c in cols])


def pack_keep_nan(cols: list[str]) -> Column:
    """Wide columns -> array<double> keeping NaN as NaN (lossless packing)."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def unpack(array_col: str, names: list[str]) -> list[Column]:
    """array column -> one column per element, named ``names``."""
    return [F.col(array_col)[i].alias(n) for i, n in enumerate(names)]


def zeros(n: int) -> Column:
    return F.array_repeat(F.lit(0.0), n)


def _xyz(p: Column) -> Column:
    return F.array(nan_to_null(p["x"]), nan_to_null(p["y"]), nan_to_null(p["z"]))


def point_array(points: Column) -> Column:
    """array<struct<x,y,z,...>> -> flat array<double> of x, y, z per point.
    A null list stays null."""
    return F.flatten(F.transform(points, _xyz))


def point_confidence(p: Column) -> Column:
    """First non-zero, non-null of visibility and presence, else 1.0."""
    vis = p["visibility"].cast("double")
    pres = p["presence"].cast("double")
    return (F.when(vis.isNotNull() & (vis != 0.0), vis)
            .when(pres.isNotNull() & (pres != 0.0), pres)
            .otherwise(F.lit(1.0)))


def hand_mean_confidence(points: Column) -> Column:
    """Mean point confidence of a hand list (null list -> null)."""
    total = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + point_confidence(p))
    return F.try_divide(total, F.size(points))


def gated_hand(points: Column, threshold: float | None) -> Column:
    """Flat 63 values of a hand kept by the confidence gate, else 63 zeros.

    With ``threshold`` None there is no gate: any detected hand is kept.
    """
    flat = point_array(points)
    if threshold is None:
        keep = points.isNotNull()
    else:
        keep = points.isNotNull() & (hand_mean_confidence(points) >= F.lit(float(threshold)))
    return F.when(keep, flat).otherwise(zeros(HAND_WIDTH))


def gated_pose(body: Column, threshold: float | None) -> Column:
    """Flat 18 values of body points 11-16; a point whose visibility (null as
    0) is below ``threshold`` becomes zeros. A null body gives 18 zeros."""
    upper = F.slice(body, POSE_POINTS[0] + 1, len(POSE_POINTS))

    def one(p):
        if threshold is None:
            return _xyz(p)
        vis = F.coalesce(p["visibility"].cast("double"), F.lit(0.0))
        return F.when(vis >= F.lit(float(threshold)), _xyz(p)).otherwise(zeros(3))

    return F.when(body.isNotNull(), F.flatten(F.transform(upper, one))).otherwise(zeros(POSE_WIDTH))


def is_present(arr: Column, width: int) -> Column:
    """True if any element has absolute value > EPS (nulls ignored).

    Unrolled into one ``greatest`` so that it stays inside generated code.
    """
    biggest = F.greatest(*[F.abs(arr[k]) for k in range(width)])
    return F.coalesce(biggest > F.lit(EPS), F.lit(False))


def any_null(arr: Column, width: int) -> Column:
    """True if any of the first ``width`` elements is null."""
    return reduce(lambda a, b: a | b, [arr[k].isNull() for k in range(width)])


def max_abs(arr: Column, width: int) -> Column:
    """Largest absolute element, nulls skipped (null if all are null)."""
    return F.greatest(*[F.abs(arr[k]) for k in range(width)])
