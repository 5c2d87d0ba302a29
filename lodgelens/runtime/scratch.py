"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lodgelens.runtime.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ManagedFolder(Folder):
    """A uniquely named scratch folder. Only folders of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: Folder | str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


_application_folders: dict[str, _ManagedFolder] = {}
_scope_folder: ContextVar[_ManagedFolder | None] = ContextVar(
    "scope_folder", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, _ManagedFolder] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return sc.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not is_local(sc):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when its ``scratch_scope`` or Spark exits."""
    return str(_scratch_folder(spark, prefix))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Required for long-running jobs.

    DataFrames built inside the block cannot be read after it exits.
    """
    folder = _ManagedFolder(spark, shared_folder(spark), "lodgelens")
    token = _scope_folder.set(folder.create())
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a scratch Parquet table and return a scan of that table.

    This truncates the lineage like a checkpoint, but also provides size statistics for broadcast
    decisions and lets later scans prune columns. The shuffle files used to compute the table are
    deleted immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    folder = _scratch_folder(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(str(folder))
    table = (reader or spark).read.schema(df.schema).parquet(str(folder))
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when nothing will read them again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if (folder := _table_folders.pop(table, None)) is not None:
            folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    # With concurrent callers, only the thread that enabled the setting disables it again.
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _scratch_folder(spark: SparkSession, prefix: str) -> _ManagedFolder:
    return _ManagedFolder(
        spark, _scope_folder.get() or _application_folder(spark), prefix
    )


def _application_folder(spark: SparkSession) -> _ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = _ManagedFolder(spark, shared_folder(spark), "lodgelens")
        folder.create()
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]
