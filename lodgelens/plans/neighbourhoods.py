"""Queries on neighbourhood boundary polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import hosts, market, neighbourhoods
from lodgelens.jobs.neighbourhoods import write_neighbourhood_mapping
from lodgelens.operators.containment import PolygonIndex
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.tables import ParquetTables


def assign_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing-to-neighbourhood mapping from the listings file and GeoJSON files."""
    staged = stage_input_files(
        ParquetTables(spark, data_dir), "listings", "boundary_files"
    )
    return write_neighbourhood_mapping(
        spark, staged.folder, scratch_path(spark, "neighbourhood-map"), staged.dialect
    )


def boundary_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polygon in the boundary documents, with its rings and bounding box."""
    return ParquetTables(spark, data_dir).polygons


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per polygon of each named neighbourhood."""
    named = ParquetTables(spark, data_dir).polygons.where(
        F.col("neighbourhood").isNotNull()
    )
    return named.select("neighbourhood", "polygon_no", "rings")


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to every polygon that contains it, including unnamed polygons."""
    tables = ParquetTables(spark, data_dir)
    matches = PolygonIndex(tables.polygons).join(
        tables.listings.select("id", *POSITION)
    )
    return matches.select("id", "city", "feature_no", "polygon_no")


def listing_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null rows of the declared neighbourhood mapping, with each listing's city."""
    tables = ParquetTables(spark, data_dir)
    listing_cities = tables.listings.select("id", "city")
    return lookup_join(tables.neighbourhood_map.dropna(), listing_cities, ["id"])


def neighbourhood_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city report's price, demand and spending metrics per GeoJSON neighbourhood."""
    tables = ParquetTables(spark, data_dir)
    assigned = neighbourhoods.assign_neighbourhoods(
        tables.listings, tables.polygons, "city", "price", "reviews_per_month"
    )
    return market.market_figures(assigned, ["city", "neighbourhood"])


def top_hosts_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts by income per GeoJSON neighbourhood, with their income share."""
    tables = ParquetTables(spark, data_dir)
    assigned = neighbourhoods.assign_neighbourhoods(
        tables.listings, tables.polygons, "city", "price", "host_id", "host_name"
    )
    matched = assigned.where(F.col("neighbourhood").isNotNull())
    return hosts.get_top_hosts_with_share(
        matched, tables.calendar, ["city", "neighbourhood"]
    )


def neighbourhood_map_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the declared mapping and the boundary polygons per city."""
    tables = ParquetTables(spark, data_dir)
    return neighbourhoods.compute_mapping_agreement(
        tables.listings, tables.neighbourhood_map, tables.polygons
    )


def nearest_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbourhood within 1 km for listings outside every boundary."""
    tables = ParquetTables(spark, data_dir)
    return neighbourhoods.nearest_neighbourhood(tables.listings, tables.polygons)


def neighbourhood_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each GeoJSON neighbourhood's area and listings per square kilometre."""
    tables = ParquetTables(spark, data_dir)
    return neighbourhoods.compute_listing_density(tables.listings, tables.polygons)


def neighbourhood_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent neighbourhoods, including cross-city pairs, and their overlap area."""
    return neighbourhoods.find_adjacent_neighbourhoods(
        ParquetTables(spark, data_dir).polygons
    )
