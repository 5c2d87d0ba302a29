"""Amenity analyses. Amenities are deduplicated within each listing."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import amenity_set
from lodgelens.operators.frequent_sets import frequent_item_sets
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.similarity import similar_sets
from lodgelens.runtime.scratch import materialize

# Sentinel amenity added to every listing so that the same aggregation also computes totals.
_ALL_LISTINGS_KEY = ""


def select_listings_with_amenities(listings: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and distinct ``amenities``, dropping null lists but keeping empty ones."""
    valid_listings = listings.where(F.col("amenities").isNotNull())
    return valid_listings.select(
        *columns, amenity_set(F.col("amenities")).alias("amenities")
    )


def compute_neighbourhood_amenity_lift(
    listings: DataFrame, neighbourhood_mapping: DataFrame
) -> DataFrame:
    """Compute the ``share`` of listings with each amenity per neighbourhood, and its ``lift``.

    Lift is the neighbourhood's share divided by the share across all listings.
    """
    listing_neighbourhoods = (
        neighbourhood_mapping.select("id", "neighbourhood").dropna().distinct()
    )
    listing_amenities = select_listings_with_amenities(listings, "id")
    overall_counts = materialize(
        _explode_amenities(listing_amenities).groupBy("amenity").count()
    )
    neighbourhood_counts = _explode_amenities(
        listing_amenities.join(listing_neighbourhoods, "id")
    ).groupBy("neighbourhood", "amenity")
    neighbourhood_counts = materialize(
        neighbourhood_counts.agg(F.count("*").alias("n_listings"))
    )

    is_total = F.col("amenity") == _ALL_LISTINGS_KEY
    neighbourhood_totals = neighbourhood_counts.where(is_total).select(
        "neighbourhood", F.col("n_listings").alias("n_here")
    )
    share = F.col("n_listings") / F.col("n_here")
    overall_share = (
        F.col("count") / overall_counts.where(is_total).select("count").scalar()
    )
    counts_with_totals = lookup_join(
        neighbourhood_counts.where(~is_total), neighbourhood_totals, ["neighbourhood"]
    )
    return lookup_join(counts_with_totals, overall_counts, ["amenity"]).select(
        "neighbourhood",
        "amenity",
        "n_listings",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def compute_price_premium(listings: DataFrame) -> DataFrame:
    """Compute the price premium of listings with each amenity over those without it.

    Prices are first normalized by the mean for the same city and room type, so that an amenity
    does not appear valuable just because it is common in expensive markets.
    """
    market_keys = ["city", "room_type"]
    priced_listings = select_listings_with_amenities(
        listings.where(F.col("price") > 0), *market_keys, "price"
    )
    mean_prices = materialize(
        priced_listings.groupBy(*market_keys).agg(F.avg("price").alias("mean_price"))
    )
    totals = materialize(
        _explode_amenities(
            lookup_join(priced_listings, mean_prices, market_keys, nulls_match=True)
        )
        .groupBy("amenity")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("price") / F.col("mean_price")).alias("total"),
        )
    )
    is_total = F.col("amenity") == _ALL_LISTINGS_KEY
    mean_with_amenity = F.col("total") / F.col("n")
    mean_without_amenity = F.try_divide(
        F.col("all.total") - F.col("total"), F.col("all.n") - F.col("n")
    )
    return (
        totals.where(~is_total)
        .withColumn(
            "all", totals.where(is_total).select(F.struct("n", "total")).scalar()
        )
        .select(
            "amenity",
            F.col("n").alias("n_listings"),
            mean_with_amenity.alias("relative_with"),
            mean_without_amenity.alias("relative_without"),
            F.try_divide(mean_with_amenity, mean_without_amenity).alias("premium"),
        )
    )


def find_frequent_itemsets(
    listings: DataFrame, min_support: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find all amenity itemsets that occur in at least a ``min_support`` fraction of listings."""
    baskets = materialize(select_listings_with_amenities(listings).toDF("items"))
    n_listings = max(baskets.count(), 1)
    return frequent_item_sets(baskets, math.ceil(min_support * n_listings)).select(
        F.array_join("items", ",").alias("amenity_set"),
        F.size("items").alias("n_amenities"),
        F.col("count").alias("n_listings"),
        (F.col("count") / n_listings).alias("support"),
    )


def find_similar_by_amenities(listings: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` approximate nearest neighbours by amenity similarity.

    Matches must have the same room type but can be in any location.
    """
    listing_amenities = select_listings_with_amenities(
        listings.where(F.col("room_type").isNotNull()), "id", "room_type"
    )
    return similar_sets(
        listing_amenities.withColumnRenamed("amenities", "items"), ["room_type"], k
    )


def _explode_amenities(listings: DataFrame) -> DataFrame:
    amenity = F.explode_outer(F.array_append("amenities", _ALL_LISTINGS_KEY))
    return listings.withColumn("amenity", amenity).drop("amenities")
