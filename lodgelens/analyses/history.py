"""Listing change history across scrapes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.ordered import OrderedGroups


def build_price_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with numbered versions and validity intervals.

    The initial version has a null ``valid_from`` and the current version a null ``valid_to``. A
    removal is a version with a null price. Unchanged scrapes extend the previous version, and
    updates with the same timestamp are deduplicated by keeping the highest ``update_id``.
    """
    initial_snapshot = listings.select(
        "id",
        F.lit(None).cast(updates.schema["scraped_at"].dataType).alias("valid_from"),
        "price",
        F.lit(False).alias("removed"),
    )
    deduped_updates = updates.groupBy("id", "scraped_at").agg(
        F.max_by(F.when(~F.col("removed"), F.col("price")), "update_id"),
        F.max_by("removed", "update_id"),
    )
    versions = (
        OrderedGroups.sort(
            initial_snapshot.union(deduped_updates), ["id"], ["valid_from"]
        )
        .with_previous("before", "price", "removed")
        .where(~F.col("before").eqNullSafe(F.struct("price", "removed")))
        .with_running_total("version", F.lit(1))
        .with_next("after", "valid_from")
    )
    return versions.rows.select(
        "id",
        F.col("version").cast("int"),
        "price",
        "removed",
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
    )
