"""Find a column's most frequent values (heavy hitters) in one pass with fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.runtime.sizing import MERGE_GROUPS

# A frequent-items sketch tracking n values has a count error of at most this factor * row count / n.
_ERROR_FACTOR = 3.5


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return frequent ``column`` values with ``approx_count`` and the exact non-null ``total``.

    Includes every value with a relative frequency of at least ``min_support``, and none below half
    of that. The count error is at most ``min_support * total / 4``.
    """
    n_tracked = math.ceil(_ERROR_FACTOR / (min_support / 4))
    threshold = 0.75 * min_support
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), F.lit(n_tracked))
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(n_tracked))
    top_values = F.call_function(
        "approx_top_k_estimate", merged, F.lit(math.ceil(2 / min_support))
    )
    return (
        df.where(F.col(column).isNotNull())
        .withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant key: without one, Spark fails on a task that has no sketch to merge.
        .groupBy(F.col("_group") >= 0)
        .agg(top_values.alias("leading"), F.sum("total").alias("total"))
        .select(F.inline("leading").alias(column, "approx_count"), "total")
        .where(F.col("approx_count") >= threshold * F.col("total"))
    )
