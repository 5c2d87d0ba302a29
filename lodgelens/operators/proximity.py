"""Spatial joins by great-circle distance. Points have ``latitude`` and ``longitude`` columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import geo
from lodgelens.operators import grid
from lodgelens.operators.joins import equi_join, lookup_join, tiled_join
from lodgelens.operators.ordered import with_adjacent_rows
from lodgelens.operators.ranking import rank_all, top_k
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import fits_broadcast, ensure_parallelism

POSITION = ("latitude", "longitude")
CENTRE = ("centre_lat", "centre_lon")
AS_CENTRE = dict(zip(POSITION, CENTRE))
AS_POSITION = dict(zip(CENTRE, POSITION))

# Margins for rounding errors. They only widen the search; the exact distance determines matches.
CHORD_MARGIN = 1e-12
_RADIUS_MARGIN_KM = 1e-6

# A finer grid approximates a circle better, but replicates its centre to more cells.
_CELLS_ACROSS = 3

_MAX_BUNDLE_SIZE = 256


@dataclass(frozen=True)
class Bundling:
    """Settings that let a join prune a whole bundle of points in a dense cell with one check.

    A cell's points are bundled in this ``order``. ``best_case`` aggregates each column that the
    join condition reads, such that the condition holds for a bundle if it holds for any member.
    """

    order: Sequence[Column | str]
    best_case: Mapping[str, Column]


def has_position() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def radius_join(
    centres: DataFrame,
    points: DataFrame,
    keys: Sequence[str] = (),
    condition: Column | None = None,
    bundling: Bundling | None = None,
) -> DataFrame:
    """Join each centre to the points within its radius, inclusive, and add their ``distance``.

    Centres have ``centre_lat``, ``centre_lon`` and ``radius_km``. A pair must also match on
    ``keys`` and satisfy ``condition``. Only points in the grid cells around a centre are compared,
    and pairs stream out of the join, so aggregate or filter them before the next shuffle. Both
    inputs are read more than once and should be materialized. With ``bundling``, a bundle's points
    are compared only with centres for which its ``best_case`` satisfies the condition.
    """
    circles = grid.with_level(bounding_boxes(centres), _CELLS_ACROSS)
    levels = grid.levels_in_use(circles)
    broadcast_points = fits_broadcast(points, copies=max(len(levels), 1))

    chord = geo.km_to_chord_length(F.col("radius_km"))
    circles = (
        ensure_parallelism(circles) if broadcast_points else circles
    ).withColumns(
        {
            **dict(zip(("_x0", "_y0", "_z0"), geo.to_unit_vector(*map(F.col, CENTRE)))),
            "_surely_in": F.greatest(chord - CHORD_MARGIN, F.lit(0.0)) ** 2,
            "_maybe_in": (chord + CHORD_MARGIN) ** 2,
        }
    )
    points = points.withColumns(
        dict(zip(("_x1", "_y1", "_z1"), geo.to_unit_vector(*map(F.col, POSITION))))
    )
    left = grid.box_cells(circles).drop(*grid.BOX)
    right = grid.point_cells(points, levels)

    # Squared chord length is cheap and resolves most pairs; only boundary cases need haversine.
    dx, dy, dz = (F.col(f"_{axis}1") - F.col(f"_{axis}0") for axis in "xyz")
    chord_sq = dx * dx + dy * dy + dz * dz
    distance = geo.haversine_km(*map(F.col, CENTRE + POSITION))
    within_radius = (chord_sq <= F.col("_maybe_in")) & (
        (chord_sq < F.col("_surely_in")) | (distance <= F.col("radius_km"))
    )
    predicate = within_radius if condition is None else condition & within_radius

    cell_keys = [*keys, *grid.CELL]
    if not broadcast_points and fits_broadcast(
        centres.select(*keys, *CENTRE), (_CELLS_ACROSS + 1) ** 2
    ):
        # With few centres, most points are out of range, so prune them before the shuffle.
        right = right.join(
            F.broadcast(left.select(*cell_keys).distinct()), cell_keys, "left_semi"
        )

    def join_to_centres(candidates: DataFrame, on: Column) -> DataFrame:
        if broadcast_points:
            return equi_join(left, F.broadcast(candidates), cell_keys, condition=on)
        return tiled_join(left, candidates, cell_keys, on)

    if bundling is None:
        pairs = join_to_centres(right, predicate)
    else:
        matched_bundles = join_to_centres(
            _bundle_points(right, cell_keys, bundling), condition
        )
        pairs = matched_bundles.select(*left.columns, F.inline("_members")).where(
            predicate
        )
    temp_cols = (
        "_x0",
        "_y0",
        "_z0",
        "_x1",
        "_y1",
        "_z1",
        "_surely_in",
        "_maybe_in",
        *grid.CELL,
    )
    return pairs.withColumn("distance", distance).drop(*temp_cols)


def nearest_neighbours(
    points: DataFrame, keys: Sequence[str], k: int, max_km: float
) -> DataFrame:
    """Return id, rank, neighbour_id and distance for each point's ``k`` nearest neighbours.

    Neighbours must match on ``keys``. Distances are compared to the micrometre, with ties broken by
    lowest ``id``. Each distinct location is searched once, using an upper bound on the radius it
    needs, so the work per point does not grow with local density.
    """
    location_keys = [*keys, *POSITION]
    valid_points = materialize(points.select("id", *location_keys).dropna())
    # Points at the same location tie on distance, so only their lowest ids can be neighbours.
    candidates = materialize(
        top_k(valid_points, location_keys, ["id"], k + 1, rank="_at_site")
    )
    centres = materialize(
        _with_knn_radius(candidates, keys, k, max_km)
        .where(F.col("_at_site") == 1)
        .select(*location_keys, "radius_km")
        .withColumnsRenamed(AS_CENTRE)
    )
    pairs = radius_join(centres, candidates.drop("_at_site"), keys)
    pairs = pairs.withColumn("_micrometres", F.floor(F.col("distance") * 1e9 + 0.5))
    nearest_by_location = (
        top_k(pairs, [*keys, *CENTRE], ["_micrometres", "id"], k + 1)
        .groupBy(*keys, *CENTRE)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "id", "distance"))).alias(
                "_nearest"
            )
        )
        .withColumnsRenamed(AS_POSITION)
    )
    neighbours = F.slice(
        F.filter("_nearest", lambda other: other["id"] != F.col("id")), 1, k
    )
    return (
        lookup_join(valid_points, materialize(nearest_by_location), location_keys)
        .select("id", F.posexplode(neighbours).alias("_place", "_other"))
        .select(
            "id",
            (F.col("_place") + 1).alias("rank"),
            F.col("_other.id").alias("neighbour_id"),
            "_other.distance",
        )
    )


def _bundle_points(
    points: DataFrame, cell_keys: Sequence[str], bundling: Bundling
) -> DataFrame:
    """Group each cell's points into bundles of ``_members`` with their ``best_case`` aggregates.

    Bundles grow with rank, so their count and size scale with the square root of the cell's rows.
    """
    rank = F.col("_in_cell")
    bundle_id = F.floor(F.sqrt(rank) * 4 + rank / _MAX_BUNDLE_SIZE).alias("_bundle")
    members = F.collect_list(F.struct(*points.drop(*cell_keys).columns)).alias(
        "_members"
    )
    best_case = [expr.alias(name) for name, expr in bundling.best_case.items()]
    ranked = rank_all(points, cell_keys, bundling.order, "_in_cell")
    return materialize(ranked.groupBy(*cell_keys, bundle_id).agg(members, *best_case))


def _with_knn_radius(
    points: DataFrame, keys: Sequence[str], k: int, max_km: float
) -> DataFrame:
    """Add a ``radius_km`` large enough to contain ``k`` other points, capped at ``max_km``.

    Any ``k`` points give an upper bound; points adjacent in Z-order give a tight one.
    """
    coords = [F.col(name) for name in POSITION]
    distances = F.transform(
        "surroundings",
        lambda other: geo.haversine_km(*coords, other["latitude"], other["longitude"]),
    )
    radius = F.get(F.sort_array(distances), k) + _RADIUS_MARGIN_KM
    z_indexed = points.withColumn("_z", geo.z_order(*coords))
    with_neighbours = with_adjacent_rows(z_indexed, keys, ["_z", "id"], k, *POSITION)
    return with_neighbours.withColumn(
        "radius_km", F.least(radius, F.lit(float(max_km)))
    )


def bounding_boxes(centres: DataFrame) -> DataFrame:
    """Add each circle's ``grid.BOX`` columns. A circle that covers a pole spans all longitudes."""
    lat, lon = map(F.col, CENTRE)
    angle = (F.col("radius_km") + _RADIUS_MARGIN_KM) / geo.EARTH_RADIUS_KM
    half_height = F.degrees(angle)
    max_lon_offset = F.degrees(
        F.asin(F.least(F.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    half_width = F.when(F.abs(lat) + half_height < 90, max_lon_offset).otherwise(180.0)
    return centres.where(
        lat.isNotNull() & lon.isNotNull() & (F.col("radius_km") >= 0)
    ).withColumns(
        {
            "min_lat": F.greatest(lat - half_height, F.lit(-90.0)),
            "max_lat": F.least(lat + half_height, F.lit(90.0)),
            "min_lon": lon - half_width,
            "max_lon": lon + half_width,
        }
    )
