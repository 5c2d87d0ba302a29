"""Exact order statistics from histograms.

A histogram has one row per group and distinct value. For low-cardinality values such as
whole-dollar prices it stays small regardless of group size, so a window over it is safe even when
a window over the raw rows is not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each group's inclusive cumulative count ``n_through`` and total count ``n_total``."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "n_through": F.sum(count_col).over(running_window),
            "n_total": F.sum(count_col).over(group_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a cumulative histogram to the value at 1-based ``position`` in ascending order."""
    return F.min(F.when(F.col("n_through") >= position, F.col(value_col)))


def median_positions(count: Column) -> tuple[Column, Column]:
    """Return the two positions whose values average to the median (equal for an odd count)."""
    return F.floor((count + 1) / 2), F.floor(count / 2) + 1


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median."""
    lower, upper = median_positions(F.col("n_total"))
    return value_at(value_col, lower) / 2 + value_at(value_col, upper) / 2


def count_at_most(
    df: DataFrame,
    value_col: str,
    bounds: DataFrame,
    bound_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return the ``count`` of rows with ``value_col <= bound_col`` per distinct group and bound."""
    values = df.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).alias(bound_col)
    )
    query_bounds = bounds.select(*keys, bound_col)
    histogram = (
        values.withColumn("_asked", F.lit(False))
        .union(query_bounds.withColumn("_asked", F.lit(True)))
        .groupBy(*keys, bound_col)
        .agg(
            F.count_if(~F.col("_asked")).alias("_count"),
            F.bool_or("_asked").alias("_asked"),
        )
    )
    return (
        with_cumulative_counts(histogram, keys, bound_col, "_count")
        .where("_asked")
        .select(*keys, bound_col, F.col("n_through").alias("count"))
    )
