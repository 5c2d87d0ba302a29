"""Recommend the listings that a returning guest is likely to book next.

Uses item-to-item collaborative filtering. Two listings are similar if several guests stayed at
both, regardless of the time between stays. Candidates are ranked by their total similarity to the
listings a guest has visited. If there are too few, the list is backfilled with the most popular
listings that the guest has not visited.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.listings import join_listings
from lodgelens.functions.parsing import parse_day
from lodgelens.operators.best_sums import top_items_by_total_score
from lodgelens.operators.cooccurrence import all_related_pairs
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import rank_all, top_k
from lodgelens.runtime.scratch import materialize

_POPULARITY_PAGE_SIZE = 16


def recommend_next_stays(
    reviews: DataFrame,
    listings: DataFrame,
    before: date,
    n: int = 10,
    min_listings: int = 3,
) -> DataFrame:
    """Return reviewer_id, rank and listing_id for each guest's top ``n`` unvisited listings.

    Uses only stays earlier than ``before``. Guests need at least ``min_listings`` visited listings.
    """
    stays = reviews.select(
        "reviewer_id", "listing_id", parse_day(F.col("date")).alias("day")
    )
    history = join_listings(stays.where(F.col("day") < before), listings).toDF(
        "user", "item", "day"
    )
    visits = materialize(history.select("user", "item").distinct())
    eligible_users = visits.groupBy("user").agg(F.count("*").alias("n_visited"))
    eligible_users = materialize(
        eligible_users.where(F.col("n_visited") >= min_listings)
    )

    eligible_visits = lookup_join(visits, eligible_users.select("user"), ["user"])
    personalized = materialize(
        top_items_by_total_score(
            materialize(eligible_visits), _item_similarities(visits), n
        )
    )

    fallback_users = eligible_users.join(
        personalized.where(F.col("rank") == n), "user", "left_anti"
    )
    candidates = (
        personalized.drop("rank")
        .union(_popular_candidates(fallback_users, visits, n))
        .groupBy("user", "item")
        .agg(F.max("score").alias("score"))
    )
    recommendations = _top_unvisited(candidates, visits, n).select(
        "user", "rank", "item"
    )
    return recommendations.toDF("reviewer_id", "rank", "listing_id")


def _item_similarities(visits: DataFrame) -> DataFrame:
    """Score each (``item``, ``other``) pair by the scaled Jaccard similarity of their guests."""
    pairs = all_related_pairs(visits)
    guest_counts = materialize(visits.groupBy("item").count())
    for side in ("item", "other"):
        pairs = lookup_join(pairs, guest_counts.toDF(side, f"n_{side}"), [side])
    # Integer sums are order-independent, which keeps the ranking deterministic.
    jaccard = F.col("shared") / (F.col("n_item") + F.col("n_other") - F.col("shared"))
    return pairs.select("item", "other", F.ceil(jaccard * 1e9).alias("score"))


def _top_unvisited(candidates: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    unvisited = candidates.join(visits, ["user", "item"], "left_anti")
    return top_k(unvisited, ["user"], [F.desc("score"), "item"], n)


def _popular_candidates(users: DataFrame, visits: DataFrame, n: int) -> DataFrame:
    """Return enough of the most popular listings per guest to include ``n`` unvisited ones."""
    popularity = rank_all(
        visits.groupBy("item").count(), [], [F.desc("count"), "item"], "place"
    )
    popularity = materialize(
        popularity.withColumn("page", F.floor(F.col("place") / _POPULARITY_PAGE_SIZE))
    )
    max_rank = F.col("n_visited") + n
    pages = F.explode(F.sequence(F.lit(0), F.floor(max_rank / _POPULARITY_PAGE_SIZE)))
    candidates = lookup_join(
        users.withColumn("page", pages),
        popularity,
        ["page"],
        condition=F.col("place") <= max_rank,
    )
    return candidates.select("user", "item", (-F.col("place")).alias("score"))
