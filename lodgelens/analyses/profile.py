"""Data profiling: distinct counts, null counts, duplicate keys and orphan rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import MERGE_GROUPS, ensure_parallelism
from lodgelens.runtime.tasks import task_count

# HLL sketches with 2**14 buckets have a 0.8% standard error and are near-exact at low cardinality.
_HLL_PRECISION = 14


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def count_distinct_per_column(df: DataFrame) -> DataFrame:
    """Return the exact non-null distinct count (``n_distinct``) per ``column_name`` in one scan."""
    counts = (
        _unpivot_distinct_values(df)
        .groupBy("column_no")
        .agg(F.count("value").alias("n_distinct"))
    )
    return _with_column_names(df, counts)


def profile_listings(listings: DataFrame) -> DataFrame:
    """Profile the listings in one scan, returning ``section``, ``name`` and ``n_distinct``.

    The ``column`` section matches ``count_distinct_per_column``. The ``city`` section has one row
    per city, including null, with the total number of cities as ``n_distinct``.
    """
    is_city = F.col("column_no") == listings.columns.index("city")
    summary = materialize(
        _unpivot_distinct_values(listings)
        .groupBy("column_no", F.when(is_city, F.col("value")).alias("city"))
        .agg(F.count("value").alias("n_distinct"))
    )
    counts = summary.groupBy("column_no").agg(F.sum("n_distinct").alias("n_distinct"))
    cities = summary.where(is_city)
    return (
        _with_column_names(listings, counts)
        .select(
            F.lit("column").alias("section"),
            F.col("column_name").alias("name"),
            "n_distinct",
        )
        .union(cities.select(F.lit("city"), "city", cities.agg(F.count("*")).scalar()))
    )


def profile_columns_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact ``n_rows`` and ``n_null``, plus ``approx_distinct``, for each table's columns.

    Only fixed-size sketches are shuffled.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        # Hashing gives all columns a common type and stops the sketch from skipping empty strings.
        summary_exprs = ", ".join(
            f"struct(count({column}) as n_values, hll_sketch_agg("
            f"nvl2({column}, xxhash64({column}), null), {_HLL_PRECISION}) as sketch)"
            for column in _quote_column_names(df)
        )
        column_stats = (
            df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
            .groupBy("_group")
            .agg(
                F.count("*").alias("n_rows"),
                F.expr(f"array({summary_exprs})").alias("summaries"),
            )
            .select("n_rows", F.posexplode("summaries").alias("column_no", "summary"))
            .groupBy("column_no")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                (F.sum("n_rows") - F.sum("summary.n_values")).alias("n_null"),
                F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
                    "approx_distinct"
                ),
            )
        )
        return _with_column_names(df, column_stats).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )


def audit_join_keys(
    df: DataFrame, key_cols: Sequence[str], listing_id_col: str, listings: DataFrame
) -> DataFrame:
    """Return a one-row summary of what a join to ``listings`` would silently drop or double-count.

    ``key_cols`` is the expected unique key and ``listing_id_col`` is the foreign key to listings.
    The output has n_rows, n_orphan_rows, n_surplus_rows, n_conflicting_keys and
    n_uncovered_listings. Rows sharing a key are compared by 64-bit hash to avoid shuffling long
    strings.
    """
    value_cols = [F.col(name) for name in df.columns if name not in key_cols]
    fingerprint = F.xxhash64(
        F.lit(0), *value_cols, *(column.isNull() for column in value_cols)
    )
    key_stats = (
        df.select(*key_cols, fingerprint.alias("fingerprint"))
        # Keys are mostly unique, so map-side aggregation would hold a whole input split in memory.
        .repartition(task_count(df), *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting"),
        )
    )
    duplicate_stats = key_stats.agg(
        F.struct(
            _sum_or_zero(F.col("n") - 1).alias("n_surplus_rows"),
            F.count_if("conflicting").alias("n_conflicting_keys"),
        )
    )
    return (
        df.groupBy(F.col(listing_id_col).alias("id"))
        .agg(F.count("*").alias("n"))
        .join(listings.select("id", F.lit(True).alias("known")), "id", "full")
        .agg(
            _sum_or_zero(F.col("n")).alias("n_rows"),
            _sum_or_zero(F.when(F.col("known").isNull(), F.col("n"))).alias(
                "n_orphan_rows"
            ),
            F.count_if(F.col("n").isNull()).alias("n_uncovered_listings"),
        )
        .withColumn("repeats", duplicate_stats.scalar())
        .select("n_rows", "n_orphan_rows", "repeats.*", "n_uncovered_listings")
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def _unpivot_distinct_values(df: DataFrame) -> DataFrame:
    """Unpivot to distinct ``(column_no, value)`` pairs, which shuffle without skew."""
    cast_exprs = ", ".join(
        f"cast({column} as string)" for column in _quote_column_names(df)
    )
    unpivoted = ensure_parallelism(df).selectExpr(
        f"posexplode(array({cast_exprs})) as (column_no, value)"
    )
    return unpivoted.distinct()


def _with_column_names(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, filling in zero counts for an empty table."""
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "column_no", "column_name"
    )
    return column_names.join(counts, "column_no", "left").drop("column_no").fillna(0)
