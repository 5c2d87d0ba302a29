"""Funnel analysis showing which filters eliminate a request's candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives import criteria
from lodgelens.analyses.alternatives.criteria import CRITERIA_COLUMNS, MARKET_KEYS
from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.calendar import BLOCK_DAYS
from lodgelens.operators.histograms import count_at_most
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION, has_position, radius_join
from lodgelens.runtime.scratch import materialize


def count_candidates(
    listings: DataFrame, calendar: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the candidates remaining per request after each filter, excluding the anchor.

    The counts are n_same_type, n_affordable, n_open and n_near. The first three cover listings in
    all locations, so they are computed from price histograms rather than a pairwise join.
    """
    valid_listings = listings.where(F.col("room_type").isNotNull())
    valid_listings = materialize(
        valid_listings.select("id", "room_type", "price", *POSITION)
    )
    availability = criteria.open_nights(
        criteria.filter_requested_dates(calendar, requests), CandidateRules()
    )
    offers = materialize(valid_listings.join(availability, "id"))

    enriched_requests = criteria.with_criteria(
        requests, valid_listings, CandidateRules()
    )
    anchor_availability = offers.select(
        F.col("id").alias("listing_id"), "period", "open_nights"
    )
    enriched_requests = lookup_join(
        enriched_requests, anchor_availability, ["listing_id", "period"], "left"
    )
    enriched_requests = materialize(
        enriched_requests.withColumn("search", criteria.digest(CRITERIA_COLUMNS))
    )

    # Raw counts include the anchor whenever it passes the filters, so it is subtracted below.
    anchor_is_affordable = F.col("anchor_price") <= F.col("max_price")
    anchor_is_eligible = anchor_is_affordable & criteria.is_open()
    stages = {
        "n_same_type": (valid_listings.groupBy("room_type").count(), F.lit(True)),
        "n_affordable": (
            _count_affordable(valid_listings, enriched_requests, "room_type"),
            anchor_is_affordable,
        ),
        "n_open": (
            _count_affordable(
                _explode_open_nights(offers), enriched_requests, *MARKET_KEYS, "night"
            ),
            anchor_is_eligible,
        ),
        "n_near": (_count_nearby(offers, enriched_requests), anchor_is_eligible),
    }
    counts = requests.select("request_id")
    for name, (raw_counts, anchor_passes) in stages.items():
        join_keys = raw_counts.drop("count").columns
        non_anchor_count = (
            F.col("count") - F.when(anchor_passes, 1).otherwise(0)
        ).alias(name)
        stage_counts = lookup_join(
            enriched_requests, materialize(raw_counts), join_keys
        ).select("request_id", non_anchor_count)
        counts = counts.unionByName(stage_counts, allowMissingColumns=True)
    return (
        counts.groupBy("request_id")
        .agg(*(F.max(name).alias(name) for name in stages))
        .fillna(0)
    )


def _count_affordable(
    listings: DataFrame, requests: DataFrame, *keys: str
) -> DataFrame:
    return count_at_most(listings, "price", requests, "max_price", keys)


def _explode_open_nights(offers: DataFrame) -> DataFrame:
    night_bits = F.explode(F.lit([2**offset for offset in range(BLOCK_DAYS)]))
    return offers.withColumn("night", night_bits).where(criteria.is_open())


def _count_nearby(offers: DataFrame, requests: DataFrame) -> DataFrame:
    offer_counts = (
        offers.where(has_position())
        .groupBy(*MARKET_KEYS, *POSITION, "price", "open_nights")
        .count()
    )
    searches = requests.select("search", *CRITERIA_COLUMNS).distinct()
    pairs = radius_join(
        searches,
        materialize(offer_counts),
        MARKET_KEYS,
        criteria.is_open_and_affordable(),
    )
    return pairs.groupBy("search").agg(F.sum("count").alias("count"))
