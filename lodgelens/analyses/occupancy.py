"""Occupancy and stay analyses.

Calendar rows are deduplicated by listing and day. A day is booked if any of its rows is booked.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import (
    BLOCK_DAYS,
    build_day_bitmaps,
    explode_days,
    contains_day,
)
from lodgelens.analyses.listings import join_listings
from lodgelens.functions.parsing import parse_day
from lodgelens.functions.pricing import REVIEW_SHARE, STAY_NIGHTS, nights_per_year
from lodgelens.operators.joins import equi_join


def daily_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute nightly listings, bookings, revenue and occupancy (also trailing 7-day) per city."""
    bitmaps = build_day_bitmaps(calendar).join(
        listings.select("id", "city", "price"), "id"
    )
    is_booked = contains_day(F.col("booked"), F.col("day"))
    daily_totals = (
        explode_days(bitmaps, F.col("observed"))
        .groupBy("city", "day")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(is_booked).alias("n_booked"),
            F.coalesce(F.sum(F.when(is_booked, F.col("price"))), F.lit(0)).alias(
                "revenue"
            ),
        )
    )
    window_7d = Window.partitionBy("city").orderBy("day").rangeBetween(-6, 0)
    return daily_totals.select(
        "city",
        F.date_from_unix_date("day").alias("date"),
        "n_listings",
        "n_booked",
        (F.col("n_booked") / F.col("n_listings")).alias("occupancy"),
        "revenue",
        (F.sum("n_booked").over(window_7d) / F.sum("n_listings").over(window_7d)).alias(
            "occupancy_7d"
        ),
    )


def booked_stretches(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive booked nights, with their length and revenue."""
    bitmaps = build_day_bitmaps(calendar).join(listings.select("id", "price"), "id")
    booked_bits = F.col("booked")
    run_starts = booked_bits.bitwiseAND(F.bitwise_not(F.shiftleft(booked_bits, 1)))
    # Shift the run's start to bit 0; adding one then flips exactly the run's bits plus one more.
    shifted = F.call_function("shiftright", booked_bits, F.pmod("day", BLOCK_DAYS))
    runs = explode_days(bitmaps, run_starts).select(
        "id",
        "price",
        "day",
        (F.bit_count(shifted.bitwiseXOR(shifted + 1)) - 1).alias("length"),
    )
    # Gaps and islands: runs adjacent across a block boundary have the same number of preceding
    # unbooked days, so grouping by that count merges them.
    running_window = Window.partitionBy("id").orderBy("day")
    days_not_booked = (
        F.col("day") + F.col("length") - F.sum("length").over(running_window)
    )
    merged_runs = (
        runs.withColumn("stretch", days_not_booked)
        .groupBy("id", "price", "stretch")
        .agg(F.min("day").alias("first"), F.sum("length").cast("int").alias("nights"))
    )
    return merged_runs.select(
        F.col("id").alias("listing_id"),
        F.date_from_unix_date("first").alias("first_night"),
        F.date_from_unix_date(F.col("first") + F.col("nights") - 1).alias("last_night"),
        "nights",
        (F.col("nights") * F.col("price")).alias("revenue"),
    )


def compare_demand_estimates(
    listings: DataFrame,
    reviews: DataFrame,
    calendar: DataFrame,
    year_bounds: tuple[date, date],
) -> DataFrame:
    """Estimate each city's yearly booked nights using three independent methods.

    ``nights_by_rate`` uses the listings' review rates, ``nights_by_reviews`` uses the number of
    reviews within ``year_bounds`` (inclusive), and ``nights_by_calendar`` extrapolates each
    listing's booked share of observed days to 365 days.
    """
    booked_share = F.sum(F.bit_count("booked")) / F.sum(F.bit_count("observed"))
    booked_shares = (
        build_day_bitmaps(calendar)
        .groupBy("id")
        .agg(booked_share.alias("booked_share"))
    )
    nights_by_rate = nights_per_year(
        F.col("reviews_per_month"), stay_nights=STAY_NIGHTS
    )
    city_totals = (
        listings.join(booked_shares, "id", "left")
        .groupBy("city")
        .agg(
            F.sum(nights_by_rate).alias("nights_by_rate"),
            F.sum("booked_share").alias("booked_share"),
        )
    )
    # Valid ISO dates sort lexicographically, and a string predicate can be pushed down to the scan.
    in_year = (
        F.col("date").between(*map(str, year_bounds))
        & parse_day(F.col("date")).isNotNull()
    )
    reviews_in_year = reviews.where(in_year).select("id", "listing_id")
    review_counts = (
        join_listings(reviews_in_year, listings, "city")
        .groupBy("city")
        .agg(F.count_distinct("id").alias("n_reviews"))
    )
    return (
        equi_join(city_totals, review_counts, ["city"], "left", nulls_match=True)
        .fillna(0, ["n_reviews", "booked_share"])
        .select(
            "city",
            "nights_by_rate",
            (F.col("n_reviews") * (STAY_NIGHTS / REVIEW_SHARE)).alias(
                "nights_by_reviews"
            ),
            (F.col("booked_share") * 365).alias("nights_by_calendar"),
        )
    )
