"""Streaming jobs for reviews. Duplicate reviews are dropped no matter how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.listings import join_listings
from lodgelens.functions.parsing import parse_day, parse_month
from lodgelens.functions.pricing import STAY_NIGHTS
from lodgelens.jobs.loading import ReviewStore
from lodgelens.operators.ranking import top_k
from lodgelens.sources.documents import watch_files
from lodgelens.sources.review_files import validate_records
from lodgelens.sources.stored import StoredTable, sum_by
from lodgelens.streaming.job import StreamingJob


class ReviewFileLoader(StreamingJob):
    """Ingests raw review files into ``store`` as they arrive, deduplicating records."""

    input_schema = "file_name string, content string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ReviewStore(spark, folder)

    def watch(self, input_path: str) -> DataFrame:
        return watch_files(self.spark, input_path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Deduplicate on a hash so the state store does not hold each record's full text.
        digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        return (
            validate_records(stream)
            .withColumn("digest", digest)
            .dropDuplicates(["digest"])
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.commit(batch_id, batch_df.drop("digest"))

    def result(self) -> DataFrame:
        """Count stored reviews, distinct listings and reviews with comments per ``date``."""
        return (
            self.store.reviews.read()
            .groupBy("date")
            .agg(
                F.count("*").alias("n_reviews"),
                F.count_distinct("listing_id").alias("n_listings"),
                F.count("comments").alias("n_commented"),
            )
        )


class GuestLeaderboard(StreamingJob):
    """Tracks the top ``k`` guests in each city by total nights."""

    input_schema = "id long, listing_id long, reviewer_id long"

    def __init__(
        self, spark: SparkSession, folder: str, listings: DataFrame, k: int = 3
    ):
        super().__init__(spark, folder)
        self._listings = listings
        self._k = k
        self._nights = StoredTable(
            spark,
            f"{folder}/nights",
            "city string, reviewer_id long, nights long",
            fold=sum_by("city", "reviewer_id"),
        )
        self._board = StoredTable(
            spark,
            f"{folder}/leaderboard",
            "city string, rank int, reviewer_id long, nights long",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", "listing_id", "reviewer_id").dropDuplicates()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = ["city", "reviewer_id"]
        by_guest = join_listings(batch_df, self._listings, "city").groupBy(*key_columns)
        self._nights.commit(
            batch_id, by_guest.agg((F.count("*") * STAY_NIGHTS).alias("nights"))
        )

        # Totals only increase, so only the previous top k and this batch's guests need ranking.
        updated_keys = self._nights.latest(through=batch_id).select(*key_columns)
        candidates = (
            self._nights.read(through=batch_id, keys=updated_keys)
            .union(self._board.latest(through=batch_id - 1).drop("rank"))
            .groupBy(*key_columns)
            .agg(F.max("nights").alias("nights"))
        )
        order_by = [F.desc("nights"), "reviewer_id"]
        self._board.commit(batch_id, top_k(candidates, ["city"], order_by, self._k))

    def result(self) -> DataFrame:
        return self._board.latest()


class MonthlyBookings(StreamingJob):
    """Aggregates bookings and guest spend by city and stay month. Late rows update past months."""

    input_schema = "id long, listing_id long, date string"

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self._listings = listings
        self._months = StoredTable(
            spark,
            f"{folder}/months",
            "city string, month date, n_bookings long, spent long",
            fold=sum_by("city", "month"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(parse_day(F.col("date")).isNotNull())
        return valid_df.select("id", "listing_id", "date").dropDuplicates()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        total_spent = F.coalesce(F.sum("price"), F.lit(0)) * STAY_NIGHTS
        deltas = (
            join_listings(batch_df, self._listings, "city", "price")
            .groupBy("city", parse_month(F.col("date")).alias("month"))
            .agg(F.count("*").alias("n_bookings"), total_spent.alias("spent"))
        )
        self._months.commit(batch_id, deltas)

    def result(self) -> DataFrame:
        return self._months.read()
