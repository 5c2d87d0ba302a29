"""Find alternatives to one anchor, using a scalar subquery so each result is a single lazy plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives.rules import (
    CandidateRules,
    parse_amenities,
    format_alternatives,
)
from lodgelens.analyses.calendar import with_night_counts
from lodgelens.functions import pricing, text
from lodgelens.functions.geo import haversine_km
from lodgelens.operators.proximity import POSITION
from lodgelens.operators.ranking import top_k


def get_anchor_candidates(
    listings: DataFrame,
    listing_id: int,
    price_pct: int,
    rules: CandidateRules = CandidateRules(),
) -> DataFrame:
    """Filter listings by the anchor's room type and price ceiling, and add an ``anchor`` struct."""
    anchor_struct = F.struct("id", "room_type", "price", "amenities", *POSITION)
    anchor = listings.where(F.col("id") == listing_id).select(anchor_struct).scalar()
    margin = rules.margin(F.lit(price_pct))
    return listings.withColumn("anchor", anchor).where(
        (F.col("room_type") == F.col("anchor.room_type"))
        & pricing.under_price_ceiling(F.col("price"), F.col("anchor.price"), margin)
        & rules.admits(F.col("id"), F.col("anchor.id"))
    )


def get_top_by_amenity_overlap(candidates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of ``get_anchor_candidates`` by amenity overlap with the anchor."""
    overlap_count = text.common_amenities(
        parse_amenities(), parse_amenities("anchor.amenities")
    )
    scored_candidates = candidates.withColumn(
        "number_of_common_amenities", overlap_count
    )
    return top_k(
        scored_candidates,
        [],
        [F.desc_nulls_last("number_of_common_amenities"), "id"],
        n,
    )


def find_alternative_listings(
    listings: DataFrame,
    calendar: DataFrame,
    listing_id: int,
    date: str,
    price_pct: int,
    max_km: float,
    n: int,
    rules: CandidateRules = CandidateRules(),
) -> DataFrame:
    """Return the top ``n`` alternatives to a single listing for one night.

    A single anchor needs no spatial index. Use ``Recommender`` for many anchors or longer stays.
    """
    if rules.nights != 1:
        raise ValueError("stays of several nights need a Recommender")
    coordinates = [
        F.col(name) for name in ("anchor.latitude", "anchor.longitude", *POSITION)
    ]
    nearby_candidates = (
        get_anchor_candidates(listings, listing_id, price_pct, rules)
        .withColumn("distance", haversine_km(*coordinates))
        .where(F.col("distance") <= max_km)
    )
    return format_alternatives(
        get_top_by_amenity_overlap(
            with_night_counts(nearby_candidates, calendar, rules.flag, date), n
        )
    )
