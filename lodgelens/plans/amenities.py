"""Queries on listing amenities."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import amenities
from lodgelens.sources.tables import ParquetTables


def neighbourhood_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's lift per neighbourhood, relative to its overall frequency."""
    tables = ParquetTables(spark, data_dir)
    return amenities.compute_neighbourhood_amenity_lift(
        tables.listings, tables.neighbourhood_map
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's price premium over other listings of the same city and room type."""
    return amenities.compute_price_premium(ParquetTables(spark, data_dir).listings)


def frequent_amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent amenity itemsets with a minimum support of 5% of listings."""
    return amenities.find_frequent_itemsets(ParquetTables(spark, data_dir).listings)


def approx_similar_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing, find five with the same room type and similar amenities, in any location."""
    return amenities.find_similar_by_amenities(ParquetTables(spark, data_dir).listings)
