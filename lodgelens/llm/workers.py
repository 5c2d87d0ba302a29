"""Helpers for sending data to Python workers."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MiB, unless a limit is already configured.

    Full texts fill Spark's default 64 MiB batches, and each task holds several off-heap copies of
    a batch. The setting does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4m")
    return df


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Return a function that tasks call to get a worker-local copy of ``value``.

    The copy is reused across tasks, so it can hold a cache. A plain broadcast would do the same,
    but would require the value's class to be installed on the executors.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy
