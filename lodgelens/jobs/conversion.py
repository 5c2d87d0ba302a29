"""Convert raw text files to stored tables and compute control totals for reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.sources.stored import StoredTable
from lodgelens.sources.tables import TEXT_TABLES, RawTables, Dialect


def convert_delivery(
    spark: SparkSession, input_folder: str, output: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Write each raw table to ``output/<name>`` and return control totals for the stored data.

    All columns remain strings, with no trimming, parsing or deduplication. A missing table fails
    the job before anything is written. A rerun resumes an interrupted conversion and is otherwise
    a no-op, so use a separate ``output`` for each delivery.
    """
    raw_tables = RawTables(spark, input_folder, dialect)
    raw_dfs = {name: raw_tables.text(name) for name in TEXT_TABLES}
    stored_dfs = {}
    for name, df in raw_dfs.items():
        table = StoredTable(spark, f"{output}/{name}", df.schema)
        table.commit(0, df)
        stored_dfs[name] = table.read()
    return compute_control_totals(stored_dfs)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute n_rows, n_null, n_chars and checksum per string column, including for empty tables.

    ``n_chars`` counts code points. ``checksum`` sums the CRC-32 of each value's UTF-8 bytes, so it
    is independent of row order. It wraps at 2**63, which takes billions of rows.
    """
    group_cols = ["table_name", "column_name"]
    value = F.col("value")
    unpivoted = reduce(
        DataFrame.union, (_cells(name, df) for name, df in tables.items())
    )
    # Per-partition sums fit in a long. Only the final aggregation needs slower decimal arithmetic.
    partition_totals = unpivoted.groupBy(*group_cols, F.spark_partition_id()).agg(
        F.count_if("is_row").alias("n_rows"),
        F.count(value).alias("n_values"),
        F.sum(F.length(value)).alias("n_chars"),
        F.sum(F.crc32(value.cast("binary"))).cast("decimal(28,0)").alias("checksum"),
    )
    modulus = F.lit(str(2**63)).cast("decimal(19,0)")
    totals = partition_totals.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_values")).alias("n_null"),
        F.sum("n_chars").alias("n_chars"),
        (F.sum("checksum") % modulus).cast("long").alias("checksum"),
    )
    return totals.fillna(0)


def _cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a placeholder per column so empty tables get totals."""
    column_structs = (
        F.struct(F.lit(name).alias("name"), df[name].alias("text"))
        for name in df.columns
    )
    values = df.select(
        F.lit(table_name), F.lit(True), F.inline(F.array(*column_structs))
    )
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(table_name),
        F.lit(False),
        F.explode(F.lit(df.columns)),
        F.lit(None).cast("string"),
    )
    return values.union(placeholders).toDF(
        "table_name", "is_row", "column_name", "value"
    )
