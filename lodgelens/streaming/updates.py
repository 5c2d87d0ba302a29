"""Streaming jobs for listing updates, whose scraped values arrive as unparsed strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.neighbourhoods import index_neighbourhoods, place
from lodgelens.jobs.listing_store import ListingStore, StoredCityReport
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.stored import StoredTable
from lodgelens.sources.tables import typed_listings
from lodgelens.streaming.job import StreamingJob


class CityMarket(StreamingJob):
    """Maintains the city report by applying inserts, updates and deletes to ``listings``."""

    input_schema = (
        "update_id long, id long, scraped_at timestamp, removed boolean, "
        "city string, price string, reviews_per_month string"
    )
    stateful = False

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self._store = ListingStore(spark, f"{folder}/listings", StoredCityReport.VALUES)
        self._report = StoredCityReport(spark, f"{folder}/report", self._store)
        self._store.initialise(listings)
        self._report.catch_up()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return typed_listings(stream)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # The merge is idempotent, so this job needs neither streaming state nor the batch ID.
        self._store.merge(batch_df)
        self._report.catch_up()

    def result(self) -> DataFrame:
        return self._report.current()


class NeighbourhoodAssignment(StreamingJob):
    """Assigns each update a neighbourhood; ``moved`` flags a change from that in ``listings``."""

    input_schema = (
        "update_id long, id long, removed boolean, latitude string, longitude string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, listings: DataFrame, polygons: DataFrame
    ):
        super().__init__(spark, folder)
        self._index = index_neighbourhoods(polygons)
        initial_df = place(listings, self._index, "id")
        self._homes = materialize(
            initial_df.select("id", F.struct("neighbourhood").alias("home"))
        )
        self._assignments = StoredTable(
            spark,
            f"{folder}/assignments",
            "update_id long, id long, neighbourhood string, moved boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        active_df = stream.where(~F.col("removed")).select("update_id", "id", *POSITION)
        return typed_listings(active_df).dropDuplicates(["update_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        assigned_df = materialize(place(batch_df, self._index, "update_id", "id"))
        same_neighbourhood = F.col("home.neighbourhood").eqNullSafe(
            F.col("neighbourhood")
        )
        joined_df = lookup_join(assigned_df, self._homes, ["id"], "left")
        has_moved = F.when(F.col("home").isNotNull(), ~same_neighbourhood)
        self._assignments.commit(batch_id, joined_df.withColumn("moved", has_moved))

    def result(self) -> DataFrame:
        return self._assignments.read()
