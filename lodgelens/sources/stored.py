"""Append-only Parquet tables with atomic, idempotent batch commits.

Each batch is written to a hidden staging folder and then renamed to ``batch=<id>``. A job that
fails mid-write leaves the table unchanged, and a retry skips batches that are already committed.
Like a streaming checkpoint, this requires atomic renames and a single writer. Nothing is ever
deleted; ``_pending-*`` folders left by interrupted jobs are ignored.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.operators.joins import equi_join
from lodgelens.runtime.folders import Folder
from lodgelens.runtime.sizing import broadcast_if_small

MergeFunction = Callable[[DataFrame], DataFrame]


class StoredTable:
    """An append-only table of numbered batches.

    If a merge function ``fold`` is given, batches hold only deltas and are merged on read, so the
    cost of writing a batch depends only on its size. A snapshot of the merged rows is saved every
    ``snapshot_every`` batches, and reads start from the latest applicable snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction | None = None,
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._fold = fold
        self._snapshot_every = snapshot_every

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return _list_batch_ids(self._folder)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        _write_batch_if_absent(df.select(*self.schema.names), self._folder, batch_id)
        if self._fold and (batch_id + 1) % self._snapshot_every == 0:
            _write_batch_if_absent(
                self.read(through=batch_id), self._snapshots(), batch_id
            )

    def read(
        self, through: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state as of batch ``through`` (inclusive).

        ``keys`` is an optional DataFrame with a subset of the merge key columns. If given, only
        matching rows are merged and returned.
        """
        snapshot = (
            _list_batch_ids(self._snapshots(), through)[-1:] if self._fold else []
        )
        batch_ids = _list_batch_ids(self._folder, through)
        df = self._scan(
            self._folder, [n for n in batch_ids if not snapshot or n > snapshot[0]]
        )
        if snapshot:
            df = self._scan(self._snapshots(), snapshot).union(df)
        if keys is not None:
            filter_keys = broadcast_if_small(keys)
            df = equi_join(df, filter_keys, keys.columns, "left_semi", nulls_match=True)
        return self._fold(df) if self._fold else df

    def latest(self, through: int | None = None) -> DataFrame:
        """Read only the latest batch, or the latest one at or before ``through``."""
        return self._scan(self._folder, _list_batch_ids(self._folder, through)[-1:])

    def commit_with_quarantine(
        self,
        batch_id: int,
        df: DataFrame,
        is_rejected: Column,
        quarantine: "StoredTable",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit rejected rows to ``quarantine`` and the rest to this table in a single pass."""
        targets = {"_rejected=true": quarantine, "_rejected=false": self}
        pending = {
            name: tbl for name, tbl in targets.items() if batch_id not in tbl.batches()
        }
        if not pending:
            return
        staging = _new_staging_folder(self._folder)
        flagged_df = df.withColumn("_rejected", is_rejected)
        flagged_df.write.partitionBy("_rejected", *partition_by).parquet(str(staging))
        for name, table in pending.items():
            (staging / name).create().publish_as(table._folder / f"batch={batch_id}")

    def _snapshots(self) -> Folder:
        return self._folder / "_snapshots"

    def _scan(self, folder: Folder, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*nulls)
        reader = self.spark.read.schema(self.schema).option("basePath", str(folder))
        paths = [f"{folder}/batch={batch_id}" for batch_id in batch_ids]
        return reader.parquet(*paths).select(*self.schema.names)


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that groups deltas by ``keys`` and sums all other columns."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        measures = [field for field in df.schema if field.name not in keys]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        return df.groupBy(*keys).agg(*sums)

    return sum_deltas


def _list_batch_ids(folder: Folder, through: int | None = None) -> list[int]:
    name_parts = [name.partition("=") for name in folder.names()]
    batch_ids = sorted(int(value) for key, _, value in name_parts if key == "batch")
    return [
        batch_id for batch_id in batch_ids if through is None or batch_id <= through
    ]


def _new_staging_folder(folder: Folder) -> Folder:
    return folder / f"_pending-{uuid.uuid4().hex}"


def _write_batch_if_absent(df: DataFrame, folder: Folder, batch_id: int) -> None:
    target = folder / f"batch={batch_id}"
    if not target.exists():
        staging = _new_staging_folder(folder)
        df.write.parquet(str(staging))
        staging.publish_as(target)
