"""Spatial self-join that finds touching or overlapping regions.

Bounding boxes are equi-joined on grid cells, without their rings. Each candidate pair of regions
then looks up only the polygons whose boxes intersect, and its overlap is computed independently.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import KM_PER_DEGREE
from lodgelens.functions.numbers import clamp
from lodgelens.operators import grid
from lodgelens.operators.joins import lookup_join, tiled_join
from lodgelens.operators.overlay import TOUCH_TOLERANCE_DEGREES, shared_area
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import shuffle_partitions


def touching_regions(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``other_<key>`` and ``overlap_km2`` for each pair of intersecting regions.

    Polygons have ``rings`` and a ``grid.BOX``. A region is the union of the polygons with the same
    ``keys``, each filled by the even-odd rule and including its boundary. The region with the lower
    keys comes first. Edges within ``TOUCH_TOLERANCE_DEGREES`` of each other count as touching, and
    geometries do not wrap at the antimeridian.
    """
    id_cols = F.struct(*keys).alias("region"), F.monotonically_increasing_id().alias(
        "polygon"
    )
    indexed_polygons = materialize(polygons.select(*id_cols, "rings", *grid.BOX))
    regions = F.col("a.region"), F.col("b.region")
    boxes = materialize(_padded_boxes(indexed_polygons))
    candidates = materialize(
        _intersecting_boxes(boxes)
        .select(
            F.least(*regions).alias("first"),
            F.greatest(*regions).alias("second"),
            F.explode(F.array("a.polygon", "b.polygon")).alias("polygon"),
        )
        .distinct()
    )
    release(boxes)

    @F.arrow_udf("double")
    def overlap_square_degrees(
        first_regions: pa.Array, second_regions: pa.Array
    ) -> pa.Array:
        def unpack_region(region: pa.ListScalar) -> list:
            return [
                [ring.values.to_numpy().reshape(-1, 2) for ring in rings]
                for rings in region
            ]

        areas = map(
            shared_area,
            map(unpack_region, first_regions),
            map(unpack_region, second_regions),
        )
        return pa.array(areas, pa.float64())

    geometries = indexed_polygons.select(
        "polygon", "region", F.transform("rings", F.flatten).alias("rings")
    )
    rings_per_side = [
        F.collect_list(F.when(F.col("region") == F.col(side), F.col("rings"))).alias(
            f"{side}s"
        )
        for side in ("first", "second")
    ]
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    overlap = (
        overlap_square_degrees.asNondeterministic()("firsts", "seconds")
        * KM_PER_DEGREE**2
    )
    other_keys = [F.col("second")[key].alias(f"other_{key}") for key in keys]
    return (
        lookup_join(candidates, geometries, ["polygon"])
        .repartition(shuffle_partitions(candidates), "first", "second")
        .groupBy("first", "second")
        .agg(*rings_per_side)
        .select("first.*", *other_keys, F.round(overlap, 9).alias("overlap_km2"))
        .where(F.col("overlap_km2").isNotNull())
    )


def _padded_boxes(polygons: DataFrame) -> DataFrame:
    bounds = {}
    for name in grid.BOX:
        padding = (
            TOUCH_TOLERANCE_DEGREES
            if name.startswith("max")
            else -TOUCH_TOLERANCE_DEGREES
        )
        limit = 90.0 if name.endswith("lat") else 180.0
        bounds[name] = clamp(F.col(name) + padding, -limit, limit)
    return grid.with_level(polygons.drop("rings").withColumns(bounds), cells_across=2)


def _intersecting_boxes(boxes: DataFrame) -> DataFrame:
    """Pair intersecting boxes ``a`` and ``b`` of different regions, at the larger box's level."""
    level = F.col(grid.LEVEL)
    probe_levels = F.filter(
        F.lit(grid.levels_in_use(boxes) or [0]), lambda other: other >= level
    )
    probe_boxes = boxes.withColumn(grid.LEVEL, F.explode(probe_levels))
    box = F.struct("region", "polygon", *grid.BOX)
    join_condition = F.col("a.region") != F.col("b.region")
    for axis in ("lat", "lon"):
        join_condition &= F.col(f"a.min_{axis}") <= F.col(f"b.max_{axis}")
        join_condition &= F.col(f"b.min_{axis}") <= F.col(f"a.max_{axis}")
    return tiled_join(
        grid.box_cells(boxes).select(*grid.CELL, box.alias("a")),
        grid.box_cells(probe_boxes).select(*grid.CELL, box.alias("b")),
        grid.CELL,
        join_condition,
    )
