"""Exact density-based clustering (DBSCAN) using great-circle distance.

Space is partitioned into cubes small enough that any two points in a cube are neighbours. A cube
with at least ``min_points`` points is *dense*: all its points are core points of the same cluster,
so no pairwise comparison is needed. Only the few points in each sparse cube need a radius search.
Dense cubes are linked through their extreme points, and are compared point by point only when that
check is inconclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import geo
from lodgelens.operators import cubes
from lodgelens.operators.graph import connected_components
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import AS_CENTRE, POSITION, has_position, radius_join
from lodgelens.runtime.scratch import materialize


def density_clusters(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """Return ``id``, ``kind`` and ``cluster`` for every point that has a position.

    A point is ``core`` when at least ``min_points``, itself included, lie within ``radius_km``.
    Connected core points form a cluster, labelled by their lowest id. A non-core point within the
    radius of a core point is ``border`` and joins the lowest such cluster. The rest are ``noise``.
    """
    # A node groups points that share a label: a dense cube, or otherwise a single position.
    # Its id is the lowest point id in the group.
    point_nodes, dense_cubes = _assign_nodes(points, radius_km, min_points)
    locations = materialize(
        point_nodes.groupBy("node", "full", *POSITION).agg(F.count("*").alias("n"))
    )

    sparse_nodes = locations.where(~F.col("full")).select(
        F.col("node").alias("centre"), *POSITION
    )
    neighbours = materialize(
        radius_join(_as_centres(sparse_nodes, radius_km), locations)
        .groupBy("centre", "node")
        .agg(F.sum("n").alias("n"))
    )
    core_centres = (
        neighbours.groupBy("centre")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_points)
    )
    core_nodes = materialize(
        dense_cubes.select("node").union(core_centres.select("centre"))
    )
    core_neighbours = lookup_join(neighbours, core_nodes, ["node"])

    edges = lookup_join(core_neighbours, core_nodes.toDF("centre"), ["centre"]).select(
        "centre", "node"
    )
    self_loops = core_nodes.select("node", "node")
    clusters = _core_clusters(
        edges.union(self_loops).toDF("a", "b"), dense_cubes, locations, radius_km
    )

    border_nodes = (
        lookup_join(core_neighbours, clusters, ["node"])
        .groupBy(F.col("centre").alias("node"))
        .agg(F.min("component").alias("component"))
        .join(core_nodes, "node", "left_anti")
    )
    node_labels = clusters.withColumn("kind", F.lit("core")).union(
        border_nodes.withColumn("kind", F.lit("border"))
    )
    return lookup_join(point_nodes, materialize(node_labels), ["node"], "left").select(
        "id",
        F.coalesce("kind", F.lit("noise")).alias("kind"),
        F.col("component").alias("cluster"),
    )


def _assign_nodes(
    points: DataFrame, radius_km: float, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return each point's ``node``, and each dense cube's ``box`` and ``outermost`` positions."""
    valid_points = points.select("id", *POSITION).where(has_position())
    indexed_points = materialize(cubes.with_cube(valid_points, radius_km))
    position = F.struct(*POSITION)
    extreme_points = [
        agg_fn(position, axis) for axis in cubes.AXES for agg_fn in (F.min_by, F.max_by)
    ]
    dense_cubes = materialize(
        indexed_points.groupBy(*cubes.CUBE)
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("node"),
            cubes.bounding_box().alias("box"),
            F.array_distinct(F.array(*extreme_points)).alias("outermost"),
        )
        .where(F.col("n") >= min_points)
    )
    point_nodes = lookup_join(
        indexed_points, dense_cubes.select(*cubes.CUBE, "node"), cubes.CUBE, "left"
    )
    dense_points = point_nodes.where(F.col("node").isNotNull()).select(
        "id", *POSITION, "node"
    )
    # The collected lists are bounded: a position in a sparse cube has under ``min_points`` points.
    sparse_points = (
        point_nodes.where(F.col("node").isNull())
        .groupBy(*POSITION)
        .agg(F.collect_list("id").alias("ids"))
        .select(
            F.explode("ids").alias("id"), *POSITION, F.array_min("ids").alias("node")
        )
    )
    point_nodes = dense_points.withColumn("full", F.lit(True)).union(
        sparse_points.withColumn("full", F.lit(False))
    )
    return materialize(point_nodes), dense_cubes


def _core_clusters(
    edges: DataFrame, dense_cubes: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Add the missing edges between dense cubes and return the core nodes' connected components."""
    cube_pairs = materialize(_neighbouring_cubes(dense_cubes, radius_km))
    edges = edges.union(cube_pairs.where("tied").select("a", "b"))
    clusters = materialize(connected_components(edges))

    unresolved_pairs = cube_pairs.where(~F.col("tied"))
    for side in "ab":
        unresolved_pairs = unresolved_pairs.join(
            clusters.toDF(side, f"cluster_{side}"), side
        )
    unresolved_pairs = materialize(
        unresolved_pairs.where(F.col("cluster_a") != F.col("cluster_b"))
    )
    if unresolved_pairs.isEmpty():
        return clusters

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        side_points = locations.select(F.col("node").alias(side), *POSITION)
        point_box = cubes.point_box(*map(F.col, POSITION))
        return materialize(
            lookup_join(side_points, unresolved_pairs, [side])
            .where(
                cubes.may_be_within(point_box, F.col(f"box_{other_side}"), radius_km)
            )
            .select("a", "b", *POSITION)
        )

    new_edges = radius_join(
        _as_centres(get_candidate_points("a", "b"), radius_km),
        get_candidate_points("b", "a"),
        ["a", "b"],
    )
    new_edges = materialize(new_edges.select("a", "b").distinct())
    if new_edges.isEmpty():
        return clusters
    return materialize(connected_components(clusters.toDF("a", "b").union(new_edges)))


def _neighbouring_cubes(dense_cubes: DataFrame, radius_km: float) -> DataFrame:
    """Return pairs of dense cubes ``a`` and ``b`` whose bounding boxes are within ``radius_km``.

    ``tied`` is true if a pair of their extreme points is also within the radius.
    """

    def select_join_side(side: str) -> DataFrame:
        return dense_cubes.select(
            F.col("node").alias(side),
            F.col("box").alias(f"box_{side}"),
            F.col("outermost").alias(f"outermost_{side}"),
            *(F.col("outermost")[0][name].alias(name) for name in POSITION),
        )

    def is_within_radius(p: Column, q: Column) -> Column:
        coordinates = [point[name] for point in (p, q) for name in POSITION]
        return geo.haversine_km(*coordinates) <= radius_km

    is_connected = F.exists(
        "outermost_a",
        lambda p: F.exists("outermost_b", lambda q: is_within_radius(p, q)),
    )
    # A cube's diagonal is under one radius, so cubes with neighbouring points are within three radii.
    centres = _as_centres(select_join_side("a"), 3 * radius_km)
    return (
        radius_join(centres, select_join_side("b"), condition=F.col("a") < F.col("b"))
        .where(cubes.may_be_within(F.col("box_a"), F.col("box_b"), radius_km))
        .select("a", "b", "box_a", "box_b", is_connected.alias("tied"))
    )


def _as_centres(points: DataFrame, radius_km: float) -> DataFrame:
    return points.withColumnsRenamed(AS_CENTRE).withColumn(
        "radius_km", F.lit(radius_km)
    )
