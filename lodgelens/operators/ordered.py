"""Running totals and lag/lead operations over ordered groups of any size.

A standard window sorts a whole group in one task. Here the data is range-partitioned evenly, so a
large group spans many partitions. Windows run within each partition, and state from other
partitions is joined in as a carry value: at most one row per partition, since only one group can
cross each partition boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgelens.operators.joins import equi_join
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import shuffle_partitions


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. Create with ``sort``, chain operations, then read ``rows``."""

    _sliced: DataFrame
    _keys: tuple[str, ...]

    @classmethod
    def sort(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Sort the rows within each group of ``keys``, treating null as a regular key value."""
        partitioned = (
            df.repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
        return cls(materialize(partitioned), tuple(keys))

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_place")

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the sum of ``value``, which must not be null, up to and including each row."""
        prior_partitions = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        cumulative = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_carried(
            name,
            summary=F.sum(value),
            carry=F.sum("_summary").over(prior_partitions),
            result=F.sum(value).over(cumulative) + F.coalesce("_carry", F.lit(0)),
        )

    def with_previous(self, name: str, *columns: str) -> Self:
        """Add a struct of the previous row's ``columns``; null on a group's first row."""
        values = F.struct(*columns)
        return self._with_carried(
            name,
            summary=F.max_by(values, "_place"),
            carry=F.lag("_summary").over(self._across_slices()),
            result=F.coalesce(F.lag(values).over(self._within_slice()), "_carry"),
        )

    def with_next(self, name: str, *columns: str) -> Self:
        """Add a struct of the next row's ``columns``; null on a group's last row."""
        values = F.struct(*columns)
        return self._with_carried(
            name,
            summary=F.min_by(values, "_place"),
            carry=F.lead("_summary").over(self._across_slices()),
            result=F.coalesce(F.lead(values).over(self._within_slice()), "_carry"),
        )

    def with_latest(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` up to and including each row (forward fill)."""
        prior_partitions = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        cumulative = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_carried(
            name,
            summary=F.max_by(value, F.when(value.isNotNull(), F.col("_place"))),
            carry=F.last("_summary", ignorenulls=True).over(prior_partitions),
            result=F.coalesce(
                F.last(value, ignorenulls=True).over(cumulative), "_carry"
            ),
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy("_place")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _with_carried(
        self, name: str, summary: Column, carry: Column, result: Column
    ) -> Self:
        join_keys = [*self._keys, "_slice"]
        carries = (
            self._sliced.groupBy(*join_keys)
            .agg(summary.alias("_summary"))
            .select(*join_keys, carry.alias("_carry"))
            .where(F.col("_carry").isNotNull())
        )
        joined = equi_join(
            self._sliced, F.broadcast(carries), join_keys, "left", nulls_match=True
        )
        return replace(self, _sliced=joined.withColumn(name, result).drop("_carry"))


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_adjacent: int,
    *columns: str
) -> DataFrame:
    """Add ``surroundings``: ``columns`` of each row and up to ``n_adjacent`` rows on either side.

    The window does not cross partitions, so it is truncated for the few rows near a partition
    boundary. Use this only where an approximate set of neighbouring rows is acceptable.
    """
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(-n_adjacent, n_adjacent)
    )
    return (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(shuffle_partitions(df), "_slice")
        .withColumn("surroundings", F.collect_list(F.struct(*columns)).over(window))
        .drop("_slice")
    )
