"""Metadata-only size checks for choosing between query plans."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Per-task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256

# Spark's default minimum split size, and the minimum input size that justifies a task when
# per-row processing is expensive.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 16 * 2**10


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether that many copies of ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is that shown by ``explain("cost")``: from the files for a scan, and generous after a
    join. It does not see rows multiplied by ``explode``: pass ``copies``, or materialize first.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) * copies <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the threshold, and a sort-merge join otherwise.

    Without a hint, Spark assumes all strings are short and may broadcast a large text column.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if the input splits would leave most cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    n_tasks = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    n_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(n_tasks, *keys) if n_tasks >= 2 * n_splits else df


def may_split_files(scan: DataFrame, path: str) -> bool:
    """Return False only if each file under ``path`` is guaranteed to be read by a single task."""
    conf = scan.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    if input_bytes(scan) <= min_split_bytes:
        return False
    files = scan.sparkSession.read.format("binaryFile").load(path)
    return not files.where(files["length"] > min_split_bytes).isEmpty()


def input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
