"""Queries on the graph of guests, listings and hosts."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import network
from lodgelens.sources.tables import ParquetTables


def also_booked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's top ten co-booked listings, ranked by number of shared guests."""
    tables = ParquetTables(spark, data_dir)
    return network.find_co_booked_listings(tables.reviews, tables.listings)


def host_guest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of hosts connected by repeat guests."""
    tables = ParquetTables(spark, data_dir)
    return network.find_host_communities(tables.reviews, tables.listings)


def listing_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's PageRank in the guest-listing graph, using twenty iterations."""
    tables = ParquetTables(spark, data_dir)
    return network.compute_listing_pagerank(tables.reviews, tables.listings)
