"""Queries that replay a full table through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.tables import ParquetTables
from lodgelens.streaming.calendar import MonthlyHostIncome
from lodgelens.streaming.replay import replay_files, replay_rows
from lodgelens.streaming.requests import AlternativesService, RequestDemand
from lodgelens.streaming.reviews import (
    GuestLeaderboard,
    MonthlyBookings,
    ReviewFileLoader,
)
from lodgelens.streaming.updates import CityMarket, NeighbourhoodAssignment


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files as they arrive in a folder and return daily review counts."""
    job = ReviewFileLoader(spark, scratch_path(spark, "review-files"))
    return replay_files(job, ParquetTables(spark, data_dir).scraped("review_files"))


def stream_guest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top three guests per city as reviews arrive."""
    tables = ParquetTables(spark, data_dir)
    job = GuestLeaderboard(spark, scratch_path(spark, "leaderboard"), tables.listings)
    return replay_rows(job, tables.reviews)


def stream_monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly bookings and spending per city as reviews arrive."""
    tables = ParquetTables(spark, data_dir)
    job = MonthlyBookings(
        spark, scratch_path(spark, "monthly-bookings"), tables.listings
    )
    return replay_rows(job, tables.reviews)


def stream_host_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly nights and income per host as calendar rows arrive."""
    tables = ParquetTables(spark, data_dir)
    job = MonthlyHostIncome(spark, scratch_path(spark, "host-income"), tables.listings)
    return replay_rows(job, tables.calendar)


def stream_city_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the city report as listings are inserted, updated and deleted."""
    tables = ParquetTables(spark, data_dir)
    job = CityMarket(spark, scratch_path(spark, "city-market"), tables.listings)
    return replay_rows(job, tables.scraped("listing_updates"))


def stream_neighbourhood_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a neighbourhood to each listing update as it arrives."""
    tables = ParquetTables(spark, data_dir)
    folder = scratch_path(spark, "assignments")
    job = NeighbourhoodAssignment(spark, folder, tables.listings, tables.polygons)
    return replay_rows(job, tables.scraped("listing_updates"))


def stream_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each request for alternative listings as it arrives."""
    tables = ParquetTables(spark, data_dir)
    folder = scratch_path(spark, "answers")
    job = AlternativesService(spark, folder, tables.listings, tables.calendar)
    return replay_rows(job, tables.requests)


def stream_request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming requests for alternatives per city over a one-day sliding window."""
    tables = ParquetTables(spark, data_dir)
    job = RequestDemand(spark, scratch_path(spark, "request-demand"), tables.listings)
    return replay_rows(job, tables.requests)
