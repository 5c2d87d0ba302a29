"""Ranking within groups, including skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.ordered import OrderedGroups

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_MAX_RANK = 2**31 - 1


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``keys`` is empty, ranked from 1.

    Each task limits its own rows to ``k`` per group before the shuffle.
    """
    if not keys:
        top_rows = (
            df.orderBy(*order_by)
            .limit(max(k, 0))
            .coalesce(1)
            .sortWithinPartitions(*order_by)
        )
        return top_rows.withColumn(
            rank, (F.monotonically_increasing_id() + 1).cast("int")
        )
    # Spark only pushes down limits up to this threshold. Raising it does not affect query results.
    conf, k = df.sparkSession.conf, min(k, _MAX_RANK)
    if k > int(conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        conf.set(_WINDOW_GROUP_LIMIT_SETTING, k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= k)


def rank_all(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Add a 1-based row number of type long per group, or overall if ``keys`` is empty."""
    if not keys:
        return rank_all(
            df.withColumn("_table", F.lit(0)), ["_table"], order_by, rank
        ).drop("_table")
    return (
        OrderedGroups.sort(df, keys, order_by).with_running_total(rank, F.lit(1)).rows
    )
