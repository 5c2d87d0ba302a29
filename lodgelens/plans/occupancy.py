"""Queries on the calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import calendar, occupancy
from lodgelens.analyses.listings import join_listings
from lodgelens.sources.tables import ParquetTables

# The most requested night, and the twelve months before the first scrape.
PEAK_NIGHT = "2016-12-29"
YEAR_BEFORE_SCRAPE = (date(2015, 12, 1), date(2016, 11, 30))


def open_listings_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings available on the peak night, with their available room counts."""
    tables = ParquetTables(spark, data_dir)
    available = calendar.with_night_counts(
        tables.listings, tables.calendar, calendar.OPEN, PEAK_NIGHT
    )
    n_open = F.col("nights").alias("n_open")
    return available.select("id", "name", "city", "room_type", "price", n_open)


def listing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked calendar rows that match a listing, with the listing's city and price."""
    tables = ParquetTables(spark, data_dir)
    booked = tables.calendar.where(F.col("available") == calendar.BOOKED).drop(
        "available"
    )
    return join_listings(booked, tables.listings, "city", "price")


def nights_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked nights per listing id in the calendar, including ids with no listing."""
    nights = calendar.nights_per_listing(ParquetTables(spark, data_dir).calendar)
    return nights.withColumnRenamed("id", "listing_id")


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly occupancy and revenue per city, with a trailing seven-day window."""
    tables = ParquetTables(spark, data_dir)
    return occupancy.daily_occupancy(tables.listings, tables.calendar)


def booked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's runs of consecutive booked nights and their revenue."""
    tables = ParquetTables(spark, data_dir)
    return occupancy.booked_stretches(tables.listings, tables.calendar)


def demand_estimate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual nights per city as estimated from review rates, reviews and the calendar."""
    tables = ParquetTables(spark, data_dir)
    return occupancy.compare_demand_estimates(
        tables.listings, tables.reviews, tables.calendar, YEAR_BEFORE_SCRAPE
    )
