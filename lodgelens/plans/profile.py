"""Queries that profile the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import profile
from lodgelens.functions.parsing import parse_currency
from lodgelens.jobs import reports
from lodgelens.plans.staging import stage_input_files
from lodgelens.sources.tables import ParquetTables

# Each table's expected primary key and its foreign key to listings.
AUDITED_TABLES = {
    "calendar_days": (["listing_id", "date"], "listing_id"),
    "reviews": (["id"], "listing_id"),
    "neighbourhood_map": (["id"], "id"),
}


def listings_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct count per column and the cities in the listings file."""
    staged = stage_input_files(ParquetTables(spark, data_dir), "listings")
    return reports.profile_report(spark, staged.folder, staged.dialect)


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each listings column, after parsing prices."""
    listings = ParquetTables(spark, data_dir).scraped("listings")
    parsed = listings.withColumn("price", parse_currency(F.col("price")))
    return profile.count_distinct_per_column(parsed)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cities in the listings table."""
    return profile.get_distinct_values(
        ParquetTables(spark, data_dir).scraped("listings"), "city"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts per column of the four main inputs."""
    tables = ParquetTables(spark, data_dir)
    table_names = ["listings", *AUDITED_TABLES]
    return profile.profile_columns_approx(
        {name: tables.scraped(name) for name in table_names}
    )


def input_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tables that reference listings for orphans, duplicate keys and conflicting rows."""
    tables = ParquetTables(spark, data_dir)
    listings = tables.scraped("listings")
    audits = [
        profile.audit_join_keys(
            tables.scraped(name), primary_key, foreign_key, listings
        ).select(F.lit(name).alias("table_name"), "*")
        for name, (primary_key, foreign_key) in AUDITED_TABLES.items()
    ]
    return reduce(DataFrame.union, audits)
