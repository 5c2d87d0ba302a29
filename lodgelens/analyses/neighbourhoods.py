"""Spatial analyses of listings and neighbourhood polygons.

Unnamed polygons are ignored, and listings are matched to polygons regardless of city. A listing
inside multiple polygons is assigned the lexicographically smallest neighbourhood name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import polygon_area_km2
from lodgelens.functions.pricing import round_half_up
from lodgelens.operators import grid
from lodgelens.operators.adjacency import touching_regions
from lodgelens.operators.containment import PolygonIndex, edges_within
from lodgelens.operators.proximity import POSITION, has_position
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import ensure_parallelism


def index_neighbourhoods(polygons: DataFrame) -> PolygonIndex:
    """Build a spatial index of the named polygons for use with ``place``."""
    return PolygonIndex(_select_named_polygons(polygons))


def place(points: DataFrame, index: PolygonIndex, *columns: str) -> DataFrame:
    """Return each point's ``columns``, ``neighbourhood`` (null if unmatched) and ``n_matches``.

    ``n_matches`` counts the distinct names of the polygons containing the point. ``columns`` must
    uniquely identify each point. They are shuffled once, so avoid large text columns.
    """
    names = F.collect_set("neighbourhood")
    return (
        index.join(ensure_parallelism(points.select(*columns, *POSITION)), "left")
        .groupBy(*columns)
        .agg(
            F.array_min(names).alias("neighbourhood"), F.size(names).alias("n_matches")
        )
    )


def assign_neighbourhoods(
    listings: DataFrame, polygons: DataFrame, *columns: str
) -> DataFrame:
    """Return each listing's ``id`` and ``columns`` with its ``neighbourhood`` and ``n_matches``."""
    return place(listings, index_neighbourhoods(polygons), "id", *columns)


def compute_mapping_agreement(
    listings: DataFrame, mapping: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Count listings per city by whether a declared neighbourhood matches a containing polygon."""
    matches = index_neighbourhoods(polygons).join(
        ensure_parallelism(listings.select("id", *POSITION))
    )
    spatial_assignments = matches.select(
        "id", "neighbourhood", F.lit(True).alias("is_drawn")
    )
    declared_assignments = mapping.select("id", "neighbourhood", F.lit(False)).dropna()
    match_statuses = (
        spatial_assignments.union(declared_assignments)
        .groupBy("id", "neighbourhood")
        .agg(
            F.bool_or("is_drawn").alias("drawn"),
            F.bool_or(~F.col("is_drawn")).alias("declared"),
        )
        .groupBy("id")
        .agg(
            F.when(F.bool_or(F.col("drawn") & F.col("declared")), "agree")
            .when(F.bool_or("drawn") & F.bool_or("declared"), "disagree")
            .when(F.bool_or("drawn"), "drawn_only")
            .otherwise("declared_only")
            .alias("verdict")
        )
    )
    counts = [
        F.count_if(F.col("verdict") == status).alias(f"n_{status}")
        for status in ("agree", "disagree", "drawn_only", "declared_only", "neither")
    ]
    return (
        listings.select("id", "city")
        .join(match_statuses, "id", "left")
        .fillna({"verdict": "neither"})
        .groupBy("city")
        .agg(*counts)
        .withColumn(
            "agreement", F.try_divide("n_agree", F.col("n_agree") + F.col("n_disagree"))
        )
    )


def nearest_neighbourhood(
    listings: DataFrame, polygons: DataFrame, max_metres: int = 1000
) -> DataFrame:
    """Find the nearest neighbourhood and its ``distance_m`` for listings outside all polygons.

    Both are null if no neighbourhood is within ``max_metres``.
    """
    named_polygons = materialize(_select_named_polygons(polygons))
    geolocated = listings.select("id", *POSITION).where(has_position())
    matches = PolygonIndex(named_polygons).join(ensure_parallelism(geolocated))
    unmatched = materialize(geolocated.join(matches, "id", "left_anti"))
    nearest = (
        edges_within(unmatched, named_polygons, (max_metres + 1) / 1000)
        .withColumn("distance_m", round_half_up(F.col("distance") * 1000).cast("int"))
        .groupBy("id", "neighbourhood")
        .agg(F.min("distance_m").alias("distance_m"))
        .where(F.col("distance_m") <= max_metres)
        .groupBy("id")
        .agg(F.min(F.struct("distance_m", "neighbourhood")).alias("nearest"))
    )
    joined = unmatched.join(nearest, "id", "left")
    return joined.select("id", "nearest.neighbourhood", "nearest.distance_m")


def compute_listing_density(listings: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute the area, listing count and density of each neighbourhood in each boundary file."""
    keys = ["city", "neighbourhood"]
    named_polygons = materialize(_select_named_polygons(polygons, "city"))
    area = polygon_area_km2(F.col("rings"), (F.col("min_lat") + F.col("max_lat")) / 2)
    areas = named_polygons.groupBy(*keys).agg(F.sum(area).alias("area_km2"))
    matches = PolygonIndex(named_polygons).join(
        ensure_parallelism(listings.select("id", *POSITION))
    )
    counts = matches.groupBy(*keys).agg(F.count_distinct("id").alias("n_listings"))
    density = F.when(F.col("area_km2") > 0, F.col("n_listings") / F.col("area_km2"))
    joined = areas.join(counts, keys, "left").fillna({"n_listings": 0})
    return joined.withColumn("listings_per_km2", density)


def find_adjacent_neighbourhoods(polygons: DataFrame) -> DataFrame:
    """Find touching or overlapping neighbourhood pairs across all cities, with the overlap area."""
    return touching_regions(
        _select_named_polygons(polygons, "city"), ["city", "neighbourhood"]
    )


def _select_named_polygons(polygons: DataFrame, *columns: str) -> DataFrame:
    named_polygons = polygons.where(F.col("neighbourhood").isNotNull())
    return named_polygons.select(*columns, "neighbourhood", "rings", *grid.BOX)
