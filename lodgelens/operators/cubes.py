"""Bucket points into a 3D grid of cubes and bound the distances between groups of points.

All measurements use the unit sphere, where chord length increases monotonically with great-circle
distance.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import geo
from lodgelens.operators.proximity import CHORD_MARGIN, POSITION

AXES = ("x", "y", "z")
CUBE = ("cube_x", "cube_y", "cube_z")


def with_cube(points: DataFrame, diagonal_km: float) -> DataFrame:
    """Add ``AXES`` and ``CUBE`` columns. Points in a cube are less than ``diagonal_km`` apart."""
    side_length = geo.km_to_chord_length(F.lit(diagonal_km)) / math.sqrt(3) * (1 - 1e-6)
    cartesian_points = points.withColumns(
        dict(zip(AXES, geo.to_unit_vector(*map(F.col, POSITION))))
    )
    cube_indices = [F.floor(F.col(axis) / side_length) for axis in AXES]
    return cartesian_points.withColumns(dict(zip(CUBE, cube_indices)))


def bounding_box() -> Column:
    """Aggregate the output of ``with_cube`` to the minimum and maximum on each axis."""
    return F.struct(*(F.array(F.min(axis), F.max(axis)).alias(axis) for axis in AXES))


def point_box(lat: Column, lon: Column) -> Column:
    """Return the bounding box of a single point."""
    coordinates = geo.to_unit_vector(lat, lon)
    return F.struct(
        *(F.array(value, value).alias(axis) for axis, value in zip(AXES, coordinates))
    )


def may_be_within(box_a: Column, box_b: Column, max_km: float) -> Column:
    """Return false only if the minimum distance between the boxes exceeds ``max_km``."""
    gaps = (
        F.greatest(
            box_a[axis][0] - box_b[axis][1], box_b[axis][0] - box_a[axis][1], F.lit(0.0)
        )
        for axis in AXES
    )
    return (
        F.sqrt(sum(gap**2 for gap in gaps))
        <= geo.km_to_chord_length(F.lit(max_km)) + CHORD_MARGIN
    )


def wholly_within(box_a: Column, box_b: Column, max_km: float) -> Column:
    """Return true only if the maximum distance between the boxes is within ``max_km``."""
    spans = (
        F.greatest(box_a[axis][1] - box_b[axis][0], box_b[axis][1] - box_a[axis][0])
        for axis in AXES
    )
    return (
        F.sqrt(sum(span**2 for span in spans))
        < geo.km_to_chord_length(F.lit(max_km)) - CHORD_MARGIN
    )
