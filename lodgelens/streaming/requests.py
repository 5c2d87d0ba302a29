"""Streaming jobs for alternative listing requests, deduplicated by ``request_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives.recommender import Recommender
from lodgelens.analyses.listings import join_listings
from lodgelens.operators.joins import lookup_join
from lodgelens.sources.stored import StoredTable, sum_by
from lodgelens.streaming.job import StreamingJob


class AlternativesService(StreamingJob):
    """Answers each request with a ``status`` and the IDs of its ``alternatives`` in rank order.

    The status is ``ok``, ``none`` when no alternatives were found, or ``unknown_listing``.
    """

    input_schema = "request_id long, listing_id long, date string, price_pct int, max_km int, top_n int"

    def __init__(
        self, spark: SparkSession, folder: str, listings: DataFrame, calendar: DataFrame
    ):
        super().__init__(spark, folder)
        self._known = listings.select(
            F.col("id").alias("listing_id"), F.lit(True).alias("known")
        )
        self._recommender = Recommender(listings, calendar)
        self._answers = StoredTable(
            spark,
            f"{folder}/answers",
            "request_id long, status string, alternatives array<long>",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked = F.sort_array(F.collect_list(F.struct("rank", "id")))["id"]
        found = (
            self._recommender.answer(batch_df)
            .groupBy("request_id")
            .agg(ranked.alias("found"))
        )
        status = (
            F.when(F.col("known").isNull(), "unknown_listing")
            .when(F.col("found").isNull(), "none")
            .otherwise("ok")
        )
        responses = (
            lookup_join(batch_df, self._known, ["listing_id"], "left")
            .join(found, "request_id", "left")
            .withColumns(
                {"status": status, "alternatives": F.coalesce("found", F.array())}
            )
        )
        self._answers.commit(batch_id, responses)

    def result(self) -> DataFrame:
        return self._answers.read()


class RequestDemand(StreamingJob):
    """Aggregates requests per city over a sliding window. Late rows update existing windows."""

    input_schema = (
        "request_id long, requested_at timestamp, listing_id long, price_pct int"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._listings = listings
        self._window = F.window("requested_at", length, slide)
        self._windows = StoredTable(
            spark,
            f"{folder}/windows",
            "city string, window_start timestamp, n_requests long, price_pct_sum long",
            fold=sum_by("city", "window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            join_listings(batch_df, self._listings, "city")
            .groupBy("city", self._window)
            .agg(
                F.count("*").alias("n_requests"),
                F.sum("price_pct").alias("price_pct_sum"),
            )
        )
        self._windows.commit(
            batch_id, deltas.withColumn("window_start", F.col("window.start"))
        )

    def result(self) -> DataFrame:
        avg_price_pct = (F.col("price_pct_sum") / F.col("n_requests")).alias(
            "avg_price_pct"
        )
        return self._windows.read().select(
            "city", "window_start", "n_requests", avg_price_pct
        )
