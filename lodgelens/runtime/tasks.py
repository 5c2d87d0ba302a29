"""Task size limits for memory-intensive operations such as sorts and aggregations.

Spark sizes tasks by compressed bytes, which can put tens of millions of narrow rows in one task.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def task_count(df: DataFrame, growth: float = 1) -> int:
    """Return the number of tasks needed for ``growth`` times the row count of ``df``.

    This triggers a count, so pass a materialized table.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, int(df.count() * growth) // ROWS_PER_TASK + 1)


@contextmanager
def small_shuffle_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the AQE advisory partition size to 16 MiB, unless already configured."""
    if spark.conf.get(_TASK_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_TASK_BYTES_SETTING, "16m")
    try:
        yield
    finally:
        spark.conf.unset(_TASK_BYTES_SETTING)
