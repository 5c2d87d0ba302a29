"""Base class for Structured Streaming jobs with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgelens.runtime.scratch import is_local, materialize, scratch_scope
from lodgelens.sources.documents import watch_folder

# Rows can arrive arbitrarily late, so deduplication state cannot expire and must be kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, one task per core works better than Spark's defaults. Cluster settings are left
# alone: the core count can change, while a checkpoint permanently fixes the number of state stores.
_PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


class StreamingJob(ABC):
    """Incrementally updates the stored tables under ``folder`` from a stream.

    Spark uses the checkpoint in that folder to retry an interrupted batch with the same batch ID,
    and ``StoredTable`` commits each ID only once. To resume a stopped job, recreate it with the
    same folder and start it again.
    """

    # The required input columns, and whether ``prepare`` uses Spark's state store.
    input_schema: str
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations: filtering, projection and stateful deduplication."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch to the stored tables. Must be idempotent across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def watch(self, input_path: str) -> DataFrame:
        """Read the Parquet files arriving under ``input_path`` as this job's input stream."""
        return watch_folder(self.spark, input_path, "parquet", self.input_schema)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _apply_default_settings(
            self.spark, get_default_settings(self.spark.sparkContext)
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.stateful:
                # Evaluating a batch updates the state store, so do it exactly once, even on retry.
                batch_df = materialize(batch_df, reader=self.spark)
            self.absorb(batch_df, batch_id)


def get_default_settings(sc: SparkContext) -> dict[str, str]:
    """Return the default Spark settings for streaming jobs. Session settings take precedence."""
    if not is_local(sc):
        return _STATE_SETTINGS
    return _STATE_SETTINGS | dict.fromkeys(
        _PER_CORE_SETTINGS, str(sc.defaultParallelism)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
