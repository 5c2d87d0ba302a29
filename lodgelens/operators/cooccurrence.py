"""Exact top-k item co-occurrence, ranked by the number of shared users.

Generating every item pair for a user is quadratic, so it is done only for light users (those with
few items), which bounds the rows per interaction. An item's top matches are either among those
pairs or among its top matches by heavy users alone. The latter are searched without materializing
or shuffling the candidate pairs:

* Light-user pairs give each item a threshold: its ``k``-th highest count so far. A match that meets
  it must share one of the item's least active users, so the most active generate no pairs (prefix
  filtering).
* Items with identical heavy users tie, so only those with the lowest ids are candidates.
* Pairs that meet the threshold are limited to ``k`` per item in the task that generates them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join, tiled_join
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize, release

# Users with more items than this are heavy users. Affects performance only, never the result.
HEAVY_USER_THRESHOLD = 64

_MIN_SHARED_USERS = 2


def related_items(
    interactions: DataFrame, k: int, heavy_threshold: int = HEAVY_USER_THRESHOLD
) -> DataFrame:
    """Return each item's top ``k`` related items from rows of ``user`` and ``item``.

    Pairs need at least two shared users and are ranked by that count, then by id. The output
    columns are ``item``, ``rank``, ``other``, ``shared`` and ``jaccard``.
    """
    interactions = materialize(interactions.select("user", "item").distinct())
    light_interactions, heavy_user_sets = _split_by_user_activity(
        interactions, heavy_threshold
    )

    top_light_pairs = materialize(
        _top_pairs(_light_user_pairs(light_interactions, heavy_user_sets), k)
    )
    # If a pair appears in both inputs, the light-user row has the full count.
    related = (
        top_light_pairs.union(
            _top_pairs(_heavy_user_pairs(heavy_user_sets, top_light_pairs, k), k)
        )
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )
    user_counts = interactions.groupBy("item").count()
    top_pairs = materialize(
        _top_pairs(related, k).join(user_counts.toDF("item", "n_own"), "item")
    )
    release(heavy_user_sets, top_light_pairs)
    union_size = F.col("n_own") + F.col("n_other") - F.col("shared")
    return lookup_join(
        top_pairs, user_counts.toDF("other", "n_other"), ["other"]
    ).select(
        "item",
        "rank",
        "other",
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def all_related_pairs(
    interactions: DataFrame, heavy_threshold: int = HEAVY_USER_THRESHOLD
) -> DataFrame:
    """Return all ``item``, ``other`` pairs with at least two ``shared`` users, in both directions.

    ``interactions`` contains distinct ``user`` and ``item`` pairs. A single heavy user generates no
    pairs, but the output is quadratic in the number of items that two heavy users share.
    """
    light_interactions, heavy_user_sets = _split_by_user_activity(
        interactions, heavy_threshold
    )
    queries = heavy_user_sets.withColumn("bar", F.lit(_MIN_SHARED_USERS))
    # If a pair appears in both inputs, the light-user row has the full count.
    pairs = materialize(
        _light_user_pairs(light_interactions, heavy_user_sets)
        .union(_pairs_meeting_threshold(queries, heavy_user_sets))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )
    release(heavy_user_sets)
    return pairs


def _split_by_user_activity(
    interactions: DataFrame, heavy_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return light-user interactions and each item's heavy users (``own``), least active first."""
    item_counts = (
        interactions.groupBy("user")
        .agg(F.count("*").alias("n_items"))
        .where(F.col("n_items") > 1)
    )
    eligible = lookup_join(interactions, materialize(item_counts), ["user"])
    is_heavy = F.col("n_items") > heavy_threshold
    users_by_activity = F.sort_array(F.collect_list(F.struct("n_items", "user")))[
        "user"
    ]
    heavy_user_sets = materialize(
        eligible.where(is_heavy).groupBy("item").agg(users_by_activity.alias("own"))
    )
    return eligible.where(~is_heavy), heavy_user_sets


def _top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["item"], [F.desc("shared"), "other"], k)


def _light_user_pairs(
    light_interactions: DataFrame, heavy_user_sets: DataFrame
) -> DataFrame:
    """Return related pairs that share a light user; ``shared`` counts light and heavy users."""
    pair_counts = materialize(
        light_interactions.groupBy("user")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("item", F.explode("items"))
        .withColumn("other", F.explode(F.array_remove("items", F.col("item"))))
        .groupBy("item", "other")
        .count()
    )
    joined = lookup_join(pair_counts, heavy_user_sets, ["item"], "left")
    joined = lookup_join(
        joined, heavy_user_sets.toDF("other", "others"), ["other"], "left"
    )
    n_heavy = F.coalesce(F.array_size(F.array_intersect("own", "others")), F.lit(0))
    pairs = joined.select("item", "other", (F.col("count") + n_heavy).alias("shared"))
    return pairs.where(F.col("shared") >= _MIN_SHARED_USERS)


def _heavy_user_pairs(
    heavy_user_sets: DataFrame, top_light_pairs: DataFrame, k: int
) -> DataFrame:
    """Return pairs whose ``shared`` count of heavy users alone meets the item's threshold."""
    thresholds = top_light_pairs.where(F.col("rank") == k).select(
        "item", F.col("shared").alias("bar")
    )
    queries = heavy_user_sets.join(thresholds, "item", "left").fillna(
        {"bar": _MIN_SHARED_USERS}
    )
    return _pairs_meeting_threshold(
        queries, top_k(heavy_user_sets, ["own"], ["item"], k + 1)
    )


def _pairs_meeting_threshold(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each query item with the candidates that share at least ``bar`` of its ``own`` users."""

    def explode_user_prefix(items: DataFrame, users_col: str) -> DataFrame:
        prefix_length = (F.size(users_col) - F.col("bar") + 1).cast("int")
        prefix = F.slice(users_col, 1, F.greatest(prefix_length, F.lit(0)))
        return materialize(items.withColumn("user", F.explode(prefix)))

    queries = explode_user_prefix(queries, "own")
    candidates = candidates.select("item", "own", F.lit(_MIN_SHARED_USERS)).toDF(
        "other", "others", "bar"
    )
    candidates = explode_user_prefix(candidates, "others").drop("bar")

    shared_users = F.array_intersect("own", "others")
    # Emit each pair only for its least active shared user to avoid duplicates.
    is_match = (F.size(shared_users) >= F.col("bar")) & (
        F.get(shared_users, 0) == F.col("user")
    )
    pairs = tiled_join(
        queries, candidates, ["user"], (F.col("item") != F.col("other")) & is_match
    )
    return pairs.select(
        "item", "other", F.size(shared_users).cast("long").alias("shared")
    )
