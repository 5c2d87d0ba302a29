"""Guest analyses: stays, spend and retention.

Guests are identified by ``reviewer_id``, and each review of a known listing counts as one booking.
If a guest's name varies between reviews, the lexicographically smallest is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.listings import join_listings
from lodgelens.functions.parsing import parse_day, parse_month
from lodgelens.functions.pricing import STAY_NIGHTS
from lodgelens.operators import histograms
from lodgelens.operators.ordered import OrderedGroups
from lodgelens.operators.ranking import rank_all, top_k
from lodgelens.runtime.scratch import materialize

# Aggregation levels for guest counts, indexed by Spark's grouping ID.
GUEST_COUNT_LEVELS = ["city_month", "city", "month", "all"]

# Sketches of 2**14 buckets have a standard error of 0.8%.
_HLL_PRECISION = 14


def bookings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per review of a known listing, with the listing's host, city and price."""
    typed_reviews = reviews.select(
        F.col("id").alias("review_id"),
        "listing_id",
        parse_day(F.col("date")).alias("date"),
        "reviewer_id",
        "reviewer_name",
    )
    return join_listings(typed_reviews, listings, "host_id", "city", "price")


def compute_guest_nights(
    reviews: DataFrame, listings: DataFrame, stay_nights: int = STAY_NIGHTS
) -> DataFrame:
    """Compute the ``nights`` stayed per guest and city."""
    return _nights(_totals(reviews, listings, ["city"]), stay_nights)


def compute_guest_spend(
    reviews: DataFrame, listings: DataFrame, stay_nights: int = STAY_NIGHTS
) -> DataFrame:
    """Compute each guest's total ``n_bookings`` and ``spent`` (null if no booking has a price)."""
    return _compute_spend(_totals(reviews, listings, []), stay_nights)


def rank_guests_by_spend(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the output of ``compute_guest_spend`` with each guest's global ``rank``."""
    return rank_all(
        compute_guest_spend(reviews, listings), [], _guest_sort_order("spent")
    )


def get_top_guests_by_city(
    reviews: DataFrame, listings: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` guests by nights stayed in each city."""
    return _select_top_guests(compute_guest_nights(reviews, listings), k)


def get_top_spenders(reviews: DataFrame, listings: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` guests by total spend."""
    return _select_top_spenders(compute_guest_spend(reviews, listings), k)


def build_guest_report(
    reviews: DataFrame, listings: DataFrame, k: int = 3
) -> DataFrame:
    """Build the ``top_guests`` and ``top_spender`` sections in a single pass over the reviews."""
    city_totals = materialize(_totals(reviews, listings, ["city"]))
    overall_totals = city_totals.groupBy("reviewer_id").agg(
        F.min("reviewer_name").alias("reviewer_name"),
        F.sum("n_bookings").alias("n_bookings"),
        F.sum("prices").alias("prices"),
    )
    top_guests = _select_top_guests(
        _nights(city_totals, STAY_NIGHTS), k
    ).withColumnRenamed("nights", "value")
    top_spender = _select_top_spenders(_compute_spend(overall_totals, STAY_NIGHTS), 1)
    return top_guests.select(F.lit("top_guests").alias("section"), "*").union(
        top_spender.select(F.lit("top_spender"), F.lit(None), "*")
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention, with guests assigned to cohorts by their first review month."""
    guest_months = reviews.select(
        "reviewer_id", parse_month(F.col("date")).alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("reviewer_id"))
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("n_guests").over(Window.partitionBy("cohort"))
    return (
        guest_months.withColumn("cohort", cohort)
        .where(F.col("month").isNotNull())
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("n_guests"))
        .withColumn("retention", F.col("n_guests") / cohort_size)
    )


def compute_city_transitions(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Count city transitions between each guest's consecutive stays, with the mean gap in days."""
    dated_reviews = reviews.select(
        "id", "listing_id", "reviewer_id", parse_day(F.col("date")).alias("day")
    )
    stays = join_listings(dated_reviews, listings, "city").dropna().distinct()
    transitions = (
        OrderedGroups.sort(stays, ["reviewer_id"], ["day", "id", "listing_id"])
        .with_previous("before", "city", "day")
        .rows.where(F.col("before").isNotNull())
    )
    city_pair = F.col("before.city").alias("from_city"), F.col("city").alias("to_city")
    return transitions.groupBy(*city_pair).agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("reviewer_id").alias("n_guests"),
        F.avg(F.datediff("day", "before.day")).alias("avg_gap_days"),
    )


def compute_paid_price_quantiles(
    reviews: DataFrame,
    listings: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute each city's priced booking count and price quantiles (``p10``, ``p50``, etc.).

    Uses a histogram of whole-dollar prices, which is exact and smaller than a quantile sketch.
    """
    booking_counts = reviews.groupBy(F.col("listing_id").alias("id")).count()
    histogram = (
        booking_counts.join(listings.where(F.col("price").isNotNull()), "id")
        .groupBy("city", "price")
        .agg(F.sum("count").alias("n"))
    )
    quantiles = [
        histograms.value_at("price", F.ceil(F.col("n_total") * percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    cumulative = histograms.with_cumulative_counts(histogram, ["city"], "price", "n")
    return cumulative.groupBy("city").agg(F.sum("n").alias("n_bookings"), *quantiles)


def build_monthly_guest_sketches(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ``n_reviews`` and a HyperLogLog sketch of ``guests`` per city and month."""
    dated_reviews = reviews.select(
        "listing_id", "reviewer_id", parse_month(F.col("date")).alias("month")
    )
    return (
        join_listings(dated_reviews, listings, "city")
        .groupBy("city", "month")
        .agg(
            F.count("month").alias("n_reviews"),
            F.hll_sketch_agg("reviewer_id", _HLL_PRECISION).alias("guests"),
        )
        .where(F.col("n_reviews") > 0)
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Merge monthly guest sketches to estimate ``approx_guests`` at all ``GUEST_COUNT_LEVELS``."""
    return (
        sketches.cube("city", "month")
        .agg(
            F.lit(GUEST_COUNT_LEVELS)[F.grouping_id()].alias("level"),
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("approx_guests"),
        )
        .select("level", "city", "month", "n_reviews", "approx_guests")
    )


def _totals(
    reviews: DataFrame, listings: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    guest_reviews = reviews.select("listing_id", "reviewer_id", "reviewer_name")
    return (
        join_listings(guest_reviews, listings, *group_keys, "price")
        .groupBy("reviewer_id", *group_keys)
        .agg(
            F.min("reviewer_name").alias("reviewer_name"),
            F.count("*").alias("n_bookings"),
            F.sum("price").alias("prices"),
        )
    )


def _nights(totals: DataFrame, stay_nights: int) -> DataFrame:
    nights = (F.col("n_bookings") * stay_nights).alias("nights")
    return totals.select("city", "reviewer_id", "reviewer_name", nights)


def _compute_spend(totals: DataFrame, stay_nights: int) -> DataFrame:
    spent = (F.col("prices") * stay_nights).alias("spent")
    return totals.select("reviewer_id", "reviewer_name", "n_bookings", spent)


def _select_top_guests(guest_nights: DataFrame, k: int) -> DataFrame:
    top_guests = top_k(guest_nights, ["city"], _guest_sort_order("nights"), k)
    return top_guests.select("city", "rank", "reviewer_id", "reviewer_name", "nights")


def _select_top_spenders(guest_spend: DataFrame, k: int) -> DataFrame:
    top_spenders = top_k(
        guest_spend.where(F.col("spent").isNotNull()), [], _guest_sort_order("spent"), k
    )
    return top_spenders.select("rank", "reviewer_id", "reviewer_name", "spent")


def _guest_sort_order(metric_col: str) -> list[Column]:
    return [F.desc_nulls_last(metric_col), F.asc("reviewer_id")]
