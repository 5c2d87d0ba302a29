"""Queries that load and maintain stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.history import build_price_history
from lodgelens.analyses.restatement import restate_revenue
from lodgelens.jobs import loading
from lodgelens.jobs.listing_store import ListingStore, StoredVocabulary
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.documents import write_files
from lodgelens.sources.tables import ParquetTables


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings file into a typed table and count unparseable values."""
    staged = stage_input_files(ParquetTables(spark, data_dir), "listings")
    output_path = scratch_path(spark, "listings")
    return loading.load_listings(spark, staged.folder, output_path, staged.dialect)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar file into a date-partitioned table and return the write counts."""
    staged = stage_input_files(ParquetTables(spark, data_dir), "calendar_days")
    output_path = scratch_path(spark, "calendar")
    return loading.load_calendar(
        spark, staged.folder, output_path, dialect=staged.dialect
    )


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw review files into a typed table, dropping duplicate and malformed records."""
    input_path = scratch_path(spark, "review-files")
    write_files(ParquetTables(spark, data_dir).scraped("review_files"), input_path)
    return loading.load_review_files(spark, input_path, scratch_path(spark, "reviews"))


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the listing store in batches and return the current listings."""
    tables = ParquetTables(spark, data_dir)
    value_columns = ["host_id", "name", "city", "room_type", "price"]
    store = ListingStore(spark, scratch_path(spark, "listings"), value_columns)
    store.initialise(tables.listings)
    for batch in _split_into_batches(tables.listing_updates):
        store.merge(batch)
    return store.current()


def refresh_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vocabulary before and after applying the listing updates."""
    tables = ParquetTables(spark, data_dir)
    store = ListingStore(spark, scratch_path(spark, "listings"), ["description"])
    vocabulary = StoredVocabulary(spark, scratch_path(spark, "vocabulary"), store)
    store.initialise(tables.listings)
    vocabulary.catch_up()
    store.merge(tables.listing_updates)
    vocabulary.catch_up()
    return vocabulary.since(0)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history, with a validity period for each price."""
    tables = ParquetTables(spark, data_dir)
    return build_price_history(tables.listings, tables.listing_updates)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly revenue per city at each night's effective price and explain the variance."""
    tables = ParquetTables(spark, data_dir)
    return restate_revenue(tables.listings, tables.calendar, tables.listing_updates)


def _split_into_batches(updates: DataFrame) -> Iterator[DataFrame]:
    """Split the updates into three batches in arrival order."""
    for boundary in updates.approxQuantile(
        "update_id", [1 / 3, 2 / 3], relativeError=0.01
    ):
        in_batch = F.col("update_id") < boundary
        yield updates.where(in_batch)
        updates = updates.where(~in_batch)
    yield updates
