"""Histograms of a value over the points around each centre, pre-aggregating dense areas.

When a circle fully covers a spatial cube with many points and few distinct values, it uses the
cube's histogram instead of joining to each point. For circles that only partially overlap the
cube, the same approach is applied recursively with smaller cubes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators import cubes
from lodgelens.operators.joins import lookup_join, tiled_join
from lodgelens.operators.proximity import CENTRE, POSITION, radius_join
from lodgelens.runtime.scratch import materialize

# A cube is dense if it has more points than this, and many points per distinct value. Below
# that, joining to its points directly is cheaper than pre-aggregating.
DENSITY_THRESHOLD = 2000
_POINTS_PER_VALUE = 8
_SHRINK_FACTOR = 4
_MIN_CUBE_KM = 1e-6


def radius_histogram(
    centres: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    radius_km: float,
    crowded_above: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Sum ``n`` by ``centre`` and ``value_col`` over points in the radius with matching ``keys``.

    Centres have a unique ``centre`` and the columns ``proximity.CENTRE``. Points have a unique
    ``id``, a position, ``value_col`` and a weight ``n``. Both should be materialized.
    """

    def join_within(
        centre_df: DataFrame, point_df: DataFrame, on: Sequence[str], km: float
    ) -> DataFrame:
        return radius_join(centre_df.withColumn("radius_km", F.lit(km)), point_df, on)

    def compute_partial_counts(
        centre_df: DataFrame, point_df: DataFrame, on: Sequence[str], cube_km: float
    ) -> DataFrame:
        cube_keys = [*on, *cubes.CUBE]
        binned = cubes.with_cube(point_df, cube_km)
        dense_cubes = _find_dense_cubes(binned, cube_keys, value_col, crowded_above)
        if cube_km < _MIN_CUBE_KM or dense_cubes.isEmpty():
            return join_within(centre_df, point_df, on, radius_km).select(
                "centre", value_col, "n"
            )

        dense_cubes = materialize(dense_cubes)
        binned = materialize(
            lookup_join(
                binned, dense_cubes.select(*cube_keys, "_crowd"), cube_keys, "left"
            )
        )
        sparse_points = binned.where(F.col("_crowd").isNull()).select(*point_df.columns)
        dense_points = binned.where(F.col("_crowd").isNotNull())
        dense_points = dense_points.select(
            F.col("_crowd").alias("crowd"), "id", *POSITION, value_col, "n"
        )

        boxes = cubes.point_box(*map(F.col, CENTRE)), F.col("box")
        overlaps = materialize(
            join_within(centre_df, dense_cubes, on, radius_km + cube_km)
            .where(cubes.may_be_within(*boxes, radius_km))
            .withColumn("covered", cubes.wholly_within(*boxes, radius_km))
            .select(F.col("_crowd").alias("crowd"), "centre", *CENTRE, "covered")
        )
        histograms = dense_points.groupBy("crowd", value_col).agg(F.sum("n").alias("n"))
        full_overlaps = overlaps.where("covered").select("crowd", "centre")
        dense_counts = tiled_join(full_overlaps, histograms, ["crowd"])
        sparse_counts = join_within(centre_df, sparse_points, on, radius_km).select(
            "centre", value_col, "n"
        )
        counts = sparse_counts.union(dense_counts.select("centre", value_col, "n"))
        partial_overlaps = overlaps.where(~F.col("covered")).drop("covered")
        if partial_overlaps.isEmpty():
            return counts
        return counts.union(
            compute_partial_counts(
                partial_overlaps, dense_points, ["crowd"], cube_km / _SHRINK_FACTOR
            )
        )

    partial_counts = compute_partial_counts(centres, points, keys, radius_km)
    return partial_counts.groupBy("centre", value_col).agg(F.sum("n").alias("n"))


def _find_dense_cubes(
    binned: DataFrame, cube_keys: Sequence[str], value_col: str, crowded_above: int
) -> DataFrame:
    """Return each dense cube's ``box``, its lowest id as ``_crowd``, and that point's position."""
    threshold = F.greatest(
        F.count_distinct(value_col) * _POINTS_PER_VALUE, F.lit(crowded_above)
    )
    return (
        binned.groupBy(*cube_keys)
        .agg(
            (F.count("*") > threshold).alias("crowded"),
            F.min("id").alias("_crowd"),
            cubes.bounding_box().alias("box"),
            *(F.min_by(name, "id").alias(name) for name in POSITION),
        )
        .where("crowded")
    )
