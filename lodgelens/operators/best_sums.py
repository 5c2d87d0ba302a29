"""Top-N items per user by total score across scored lists, without fully scanning long lists.

Uses the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware", 2003). Each user's lists are scanned in descending score order, and the items found are
looked up in the unscanned tails. An unseen item cannot exceed the sum of the scores at the scan
cutoffs, so a user's result is final once the ``n``-th total reaches that sum. The remaining users
are retried with a deeper scan.

Scanned rows are shuffled once. Only candidates that could still reach the top ``n`` are
materialized and looked up. If a user has just one long list, it is scanned only as far as it can
affect the result.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import rank_all, top_k
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.tasks import task_count

PAGE_SIZE = 32
_DEPTH_GROWTH_FACTOR = 8

# Each user's score aggregation is salted, with one bucket per this many lists.
_LISTS_PER_PART = 1024


def top_items_by_total_score(
    user_items: DataFrame, item_scores: DataFrame, n: int, page: int = PAGE_SIZE
) -> DataFrame:
    """Return ``user``, ``item``, ``score`` and ``rank`` for each user's top ``n`` new items.

    ``user_items`` contains distinct ``user`` and ``item`` pairs, which are excluded from the result.
    ``item_scores`` maps each ``item`` to ``other`` items with a positive ``score``. Totals are
    exact; the page size ``page`` affects only performance and tie-breaking at the ``n``-th total.
    """
    ranked = rank_all(item_scores, ["item"], [F.desc("score"), "other"], "place")
    ranked = materialize(ranked.withColumn("page", F.floor(F.col("place") / page)))
    # Scan deeper for users with more lists, so that few of their lists need tail lookups.
    item_count = F.count("*")
    users = user_items.groupBy("user").agg(
        item_count.alias("n_held"), (item_count * page + n).alias("depth")
    )
    pending_users = materialize(users)
    lengths = materialize(ranked.groupBy("item").agg(F.count("*").alias("length")))
    user_lists = materialize(lookup_join(user_items, lengths, ["item"], "left"))
    cutoff = F.when(F.col("length") > F.col("depth"), F.col("stop")).otherwise(
        F.col("length")
    )
    results = []
    while True:
        cutoffs = _scan_cutoffs(
            user_lists.where(F.col("length") > page + n), pending_users, ranked, n
        )
        tail_bound = F.sum("score").alias("unread")
        user_bounds = cutoffs.groupBy("user").agg(
            F.max("stop").alias("stop"), tail_bound
        )
        active_users = materialize(
            pending_users.join(user_bounds, "user", "left").fillna({"unread": 0})
        )
        scans = materialize(
            lookup_join(user_lists, active_users, ["user"]).withColumn("stop", cutoff)
        )
        candidates = materialize(_select_candidates(scans, ranked, n, page))
        top_items = materialize(_rescore_candidates(candidates, cutoffs, ranked, n))

        nth_scores = top_items.where(F.col("rank") == n).select("user", "score")
        pending_users = materialize(
            active_users.join(nth_scores, "user", "left")
            .where(F.col("unread") > F.coalesce("score", F.lit(0)))
            .select(
                "user", "n_held", (F.col("depth") * _DEPTH_GROWTH_FACTOR).alias("depth")
            )
        )
        release(cutoffs, active_users, scans, candidates)
        if pending_users.isEmpty():
            return reduce(DataFrame.union, [*results, top_items])
        results.append(top_items.join(pending_users, "user", "left_anti"))


def _scan_cutoffs(
    user_lists: DataFrame, users: DataFrame, ranked: DataFrame, n: int
) -> DataFrame:
    """Return the cutoff position ``stop`` and its ``score`` per user and partially scanned list."""
    long_lists = lookup_join(
        user_lists, users, ["user"], condition=F.col("length") > F.col("depth")
    )
    # With a single long list, the first ``n_held + n`` entries include ``n`` new items, which
    # outrank every unseen item.
    is_only_long_list = F.count("*").over(Window.partitionBy("user")) == 1
    cutoff = F.when(is_only_long_list, F.col("n_held") + n).otherwise(F.col("depth"))
    positions = materialize(long_lists.select("user", "item", cutoff.alias("stop")))
    scores = ranked.selectExpr("item", "place AS stop", "score")
    cutoffs = materialize(lookup_join(positions, scores, ["item", "stop"]))
    release(positions)
    return cutoffs


def _select_candidates(
    scans: DataFrame, ranked: DataFrame, n: int, page: int
) -> DataFrame:
    """Return scanned new items that could reach a user's top ``n``, with their partial ``score``."""
    pages = scans.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.floor(F.col("stop") / page)))
    )
    within_cutoff = F.col("place") <= F.col("stop")
    scanned_items = lookup_join(
        pages, ranked, ["item", "page"], condition=within_cutoff
    )
    existing_items = scans.withColumns({"other": F.col("item"), "score": F.lit(None)})
    columns = ["user", "n_held", "unread", "other", "score"]
    salt = F.pmod(F.hash("other"), F.ceil(F.col("n_held") / _LISTS_PER_PART))
    # The ``n``-th score in any salt bucket is a lower bound on the user's ``n``-th total. The
    # threshold is null for rows ranked above it.
    threshold = F.nth_value("score", n).over(
        Window.partitionBy("user", "part").orderBy(F.desc("score"))
    )
    return (
        scanned_items.select(columns)
        .union(existing_items.select(columns))
        .select("user", salt.alias("part"), "unread", "other", "score")
        .repartition(task_count(scans, growth=page), "user", "part")
        .groupBy("user", "part", "unread", "other")
        .agg(
            F.sum("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .where("is_new")
        .withColumn("bar", threshold)
        .where(F.col("score") + F.col("unread") >= F.coalesce("bar", F.lit(0)))
        .select("user", "other", "score")
    )


def _rescore_candidates(
    candidates: DataFrame, cutoffs: DataFrame, ranked: DataFrame, n: int
) -> DataFrame:
    """Add scores from the unscanned tails and return each user's top ``n`` candidates by total."""
    lookup_keys = materialize(
        candidates.select("user", "other").join(cutoffs.drop("score"), "user")
    )
    beyond_cutoff = F.col("place") > F.col("stop")
    tail_scores = lookup_join(
        lookup_keys, ranked, ["item", "other"], condition=beyond_cutoff
    )
    totals = (
        candidates.union(tail_scores.select(*candidates.columns))
        .groupBy("user", F.col("other").alias("item"))
        .agg(F.sum("score").alias("score"))
    )
    return top_k(totals, ["user"], [F.desc("score"), "item"], n)
