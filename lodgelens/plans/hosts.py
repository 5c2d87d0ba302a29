"""Queries on hosts and their income."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import guests, hosts, labels
from lodgelens.jobs import reports
from lodgelens.plans.staging import stage_input_files
from lodgelens.sources.tables import ParquetTables, blanks_as_null


def host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report portfolio statistics and the top three hosts per city from listings and calendar files."""
    staged = stage_input_files(
        ParquetTables(spark, data_dir), "listings", "calendar_days"
    )
    return reports.host_report(spark, staged.folder, staged.dialect)


def listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings and cities of each host."""
    return hosts.listings_per_host(ParquetTables(spark, data_dir).listings)


def avg_listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of listings per host."""
    statistics = hosts.compute_portfolio_statistics(
        ParquetTables(spark, data_dir).listings
    )
    return statistics.select("avg_listings_per_host")


def multi_listing_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hosts with more than one listing."""
    statistics = hosts.compute_portfolio_statistics(
        ParquetTables(spark, data_dir).listings
    )
    return statistics.select("multi_listing_share")


def listing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked nights and revenue per listing."""
    tables = ParquetTables(spark, data_dir)
    revenue = hosts.compute_listing_revenue(tables.listings, tables.calendar)
    return revenue.select("id", "host_id", "city", "nights", "price", "revenue")


def host_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's income and rank per city."""
    tables = ParquetTables(spark, data_dir)
    return hosts.rank_hosts_by_income(tables.listings, tables.calendar)


def top_hosts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts per city by income."""
    tables = ParquetTables(spark, data_dir)
    return hosts.get_top_hosts_by_city(tables.listings, tables.calendar)


def host_income_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each city's income earned by top hosts and by multi-listing hosts."""
    tables = ParquetTables(spark, data_dir)
    return hosts.compute_income_concentration(tables.listings, tables.calendar)


def ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the reports' top three hosts and guests as one line per city."""
    tables = ParquetTables(spark, data_dir)
    listings = blanks_as_null(tables.listings, "city", "host_name")
    reviews = blanks_as_null(tables.reviews, "reviewer_name")
    return labels.format_ranking_labels(
        hosts.get_top_hosts_by_city(listings, tables.calendar),
        guests.get_top_guests_by_city(reviews, listings),
    )
