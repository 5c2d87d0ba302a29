"""Load raw text files into typed Parquet tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BOOKED, OPEN
from lodgelens.analyses.listings import clean_listings
from lodgelens.functions.parsing import parse_day
from lodgelens.runtime.sizing import ensure_parallelism
from lodgelens.runtime.tasks import small_shuffle_tasks, task_count
from lodgelens.sources import review_files
from lodgelens.sources.documents import read_files
from lodgelens.sources.stored import StoredTable
from lodgelens.sources.tables import RawTables, Dialect

CALENDAR_SCHEMA = "listing_id long, available string, date date"
CALENDAR_QUARANTINE_SCHEMA = (
    "listing_id long, available string, date_text string, reason string"
)


def load_listings(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write the typed listings table and return its rows. Fails if ``output_path`` exists."""
    scraped = RawTables(spark, input_folder, dialect).scraped("listings")
    cleaned = clean_listings(ensure_parallelism(scraped))
    cleaned.write.parquet(output_path)
    return spark.read.schema(cleaned.schema).parquet(output_path)


def load_calendar(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    batch_id: int = 0,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load a calendar batch into the ``days`` and ``quarantine`` tables under ``output_path``.

    Valid rows are partitioned by date and invalid rows are quarantined. The load is idempotent, so
    an interrupted run can be retried. Returns n_rows, n_listings and n_booked per stored date, with
    quarantined rows counted under a null date.
    """
    days = StoredTable(spark, f"{output_path}/days", CALENDAR_SCHEMA)
    quarantine = StoredTable(
        spark, f"{output_path}/quarantine", CALENDAR_QUARANTINE_SCHEMA
    )

    is_known_flag = F.col("available").isin(BOOKED, OPEN).eqNullSafe(True)
    reason = F.when(F.col("day").isNull(), "unreadable date").when(
        ~is_known_flag, "unknown flag"
    )
    is_rejected = F.col("reason").isNotNull()
    validated = (
        RawTables(spark, input_folder, dialect)
        .calendar.withColumn("day", parse_day(F.col("date")))
        .withColumn("reason", reason)
        .select(
            "listing_id",
            "available",
            F.when(~is_rejected, F.col("day")).alias("date"),
            F.when(is_rejected, F.col("date")).alias("date_text"),
            "reason",
        )
        # Rebalance to write few files per date while still splitting skewed dates across tasks.
        .hint("rebalance", "date")
    )
    validated = ensure_parallelism(validated, "date")
    with small_shuffle_tasks(spark):
        days.commit_with_quarantine(
            batch_id, validated, is_rejected, quarantine, ["date"]
        )

    stored = days.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return (
        # Repartition first: (date, listing_id) is nearly unique, so map-side aggregation would
        # hold an entire input split in memory.
        stored.repartition(task_count(stored), "date", "listing_id")
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("listing_id").alias("n_listings"),
            F.count_if(F.col("available") == BOOKED).alias("n_booked"),
        )
    )


class ReviewStore:
    """A typed ``reviews`` table and a ``quarantine`` table for malformed records, in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.reviews = StoredTable(spark, f"{path}/reviews", review_files.REVIEW_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", review_files.QUARANTINE_SCHEMA
        )

    def commit(self, batch_id: int, validated: DataFrame) -> None:
        """Commit the output of ``review_files.validate_records``. No-op if the batch exists."""
        is_rejected = F.col("reason").isNotNull()
        self.reviews.commit_with_quarantine(
            batch_id, validated, is_rejected, self.quarantine
        )


def load_review_files(
    spark: SparkSession, input_folder: str, output_path: str
) -> DataFrame:
    """Load a folder's deduplicated records into a ``ReviewStore`` and return the valid ones.

    A rerun completes an interrupted load and is otherwise a no-op. For a folder that keeps
    receiving files, use ``streaming.reviews.ReviewFileLoader``.
    """
    store = ReviewStore(spark, output_path)
    store.commit(
        0, review_files.validate_records(read_files(spark, input_folder)).distinct()
    )
    return store.reviews.read()
