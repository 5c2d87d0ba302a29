"""Streaming jobs for calendar rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BOOKED
from lodgelens.functions.parsing import parse_month
from lodgelens.sources.stored import StoredTable, sum_by
from lodgelens.streaming.job import StreamingJob


class MonthlyHostIncome(StreamingJob):
    """Sums booked nights and income by host and month. Duplicates are counted, as in the report."""

    input_schema = "listing_id long, date string, available string"
    stateful = False

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        self._priced = listings.select("id", "host_id", "price").where(
            F.col("price").isNotNull()
        )
        self._totals = StoredTable(
            spark,
            f"{folder}/income",
            "host_id long, month date, nights long, income long",
            fold=sum_by("host_id", "month"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("available") == BOOKED)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        income = F.sum(F.col("nights") * F.col("price"))
        deltas = (
            batch_df.withColumn("month", parse_month(F.col("date")))
            .groupBy(F.col("listing_id").alias("id"), "month")
            .agg(F.count("month").alias("nights"))
            .where(F.col("nights") > 0)
            .join(self._priced, "id")
            .groupBy("host_id", "month")
            .agg(F.sum("nights").alias("nights"), income.alias("income"))
        )
        self._totals.commit(batch_id, deltas)

    def result(self) -> DataFrame:
        return self._totals.read()
