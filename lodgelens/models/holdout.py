"""Train/test split for listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_held_out(listings: DataFrame, modulus: int = 5) -> DataFrame:
    """Add a ``held_out`` flag. Held-out listings are scored, but their labels are never trained on.

    The split depends only on the id, so it is stable as the data grows.
    """
    return listings.withColumn("held_out", F.col("id") % modulus == 0)
