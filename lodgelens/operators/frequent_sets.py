"""Frequent itemset mining by pattern growth, with conditional baskets stored in a DataFrame.

Each row holds a frequent itemset (the prefix), a suffix of remaining items and a basket count.
Each iteration extends every prefix by each item in its suffix. Rows are partitioned by both prefix
and suffix, so the work for one item is distributed across tasks and can spill to disk. Items are
sorted by ascending frequency, so suffixes consist of common items and many baskets aggregate into
one row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release


def frequent_item_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset in at least ``min_count`` baskets.

    Each basket is an array of distinct ``items``.
    """
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    # The number of collected items is bounded by mean basket size / relative minimum support.
    frequent_items = (
        item_counts.where(F.col("count") >= min_count)
        .orderBy("count", "item")
        .collect()
    )
    vocabulary = F.lit([row.item for row in frequent_items]).cast(
        baskets.schema["items"].dataType
    )
    item_indices = F.transform(
        "items", lambda item: F.array_position(vocabulary, item).cast("int")
    )
    conditional_baskets = baskets.select(
        F.array().cast("array<int>").alias("members"),
        F.sort_array(F.array_remove(item_indices, 0)).alias("rest"),
        F.lit(1).alias("count"),
    )
    frequent_sets, candidates = [], None
    while not frequent_sets or not frequent_sets[-1].isEmpty():
        previous = candidates
        candidates = materialize(_extend_item_sets(conditional_baskets))
        support_counts = candidates.groupBy("members").agg(
            F.sum("count").alias("count")
        )
        frequent_sets.append(
            materialize(support_counts.where(F.col("count") >= min_count))
        )
        conditional_baskets = lookup_join(
            candidates, frequent_sets[-1].select("members"), ["members"]
        )
        if previous is not None:
            release(previous)
    items = F.sort_array(
        F.transform("members", lambda index: F.element_at(vocabulary, index))
    )
    return reduce(DataFrame.union, frequent_sets).select(items.alias("items"), "count")


def _extend_item_sets(conditional_baskets: DataFrame) -> DataFrame:
    return (
        conditional_baskets.select("*", F.posexplode("rest").alias("at", "item"))
        .groupBy(
            F.array_append("members", F.col("item")).alias("members"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("count").alias("count"))
    )
