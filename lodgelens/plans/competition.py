"""Queries on nearby supply and competing listings."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import competition
from lodgelens.sources.tables import ParquetTables


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean distance and mean price of listings within each request's radius."""
    tables = ParquetTables(spark, data_dir)
    return competition.compute_supply_within_radius(tables.listings, tables.requests)


def nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest competitors of the same room type within 10 km."""
    return competition.find_nearest_competitors(ParquetTables(spark, data_dir).listings)


def comparable_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the median for its room type within 1 km."""
    return competition.compute_comparable_price_gap(
        ParquetTables(spark, data_dir).listings
    )


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters with at least five listings within 150 m of a core listing."""
    return competition.find_hotspots(ParquetTables(spark, data_dir).listings)
