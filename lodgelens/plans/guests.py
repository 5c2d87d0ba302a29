"""Queries on guests and their bookings."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import guests
from lodgelens.jobs import reports
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.stored import StoredTable
from lodgelens.sources.tables import ParquetTables


def guest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three guests per city and the top spender from listings and reviews files."""
    staged = stage_input_files(ParquetTables(spark, data_dir), "listings", "reviews")
    return reports.guest_report(spark, staged.folder, staged.dialect)


def review_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dated bookings from reviews, enriched with each listing's host, city and price."""
    tables = ParquetTables(spark, data_dir)
    return guests.bookings(tables.reviews, tables.listings)


def review_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer, listing price and city for each review."""
    return review_bookings(spark, data_dir).select(
        "reviewer_id", "reviewer_name", "price", "city"
    )


def guest_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked nights per guest and city."""
    tables = ParquetTables(spark, data_dir)
    return guests.compute_guest_nights(tables.reviews, tables.listings)


def guest_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each guest's total spend and overall rank."""
    tables = ParquetTables(spark, data_dir)
    return guests.rank_guests_by_spend(tables.reviews, tables.listings)


def top_guests_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three guests per city by booked nights."""
    tables = ParquetTables(spark, data_dir)
    return guests.get_top_guests_by_city(tables.reviews, tables.listings)


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest with the highest total spend."""
    tables = ParquetTables(spark, data_dir)
    return guests.get_top_spenders(tables.reviews, tables.listings).drop("rank")


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guest retention per cohort, defined by the month of the first stay."""
    return guests.compute_cohort_retention(ParquetTables(spark, data_dir).reviews)


def guest_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city-to-city transitions between guests' consecutive stays."""
    tables = ParquetTables(spark, data_dir)
    return guests.compute_city_transitions(tables.reviews, tables.listings)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the prices guests paid in each city."""
    tables = ParquetTables(spark, data_dir)
    return guests.compute_paid_price_quantiles(tables.reviews, tables.listings)


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests over a cube of city and month, using stored monthly sketches."""
    tables = ParquetTables(spark, data_dir)
    sketches = guests.build_monthly_guest_sketches(tables.reviews, tables.listings)
    sketch_table = StoredTable(
        spark, scratch_path(spark, "guest-sketches"), sketches.schema
    )
    sketch_table.commit(0, sketches)
    return guests.estimate_distinct_guests(sketch_table.read())
