"""Local competition analyses: supply within a radius, nearest competitors and comparable prices.

Listings with the same coordinates are pre-aggregated before any spatial join, so co-located
listings do not increase the join cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.listings import join_listings
from lodgelens.operators import histograms
from lodgelens.operators.density import density_clusters
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import (
    AS_CENTRE,
    CENTRE,
    POSITION,
    has_position,
    nearest_neighbours,
    radius_join,
)
from lodgelens.operators.radius_histogram import radius_histogram
from lodgelens.runtime.scratch import materialize


def compute_supply_within_radius(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the count, mean distance and mean price of other listings in each request radius."""
    geolocated = materialize(
        listings.select("id", "price", *POSITION).where(has_position())
    )
    queries = requests.select(
        "request_id", "listing_id", F.col("max_km").alias("radius_km")
    )
    queries = join_listings(queries.distinct(), geolocated, "price", *POSITION)
    queries = materialize(queries.withColumnsRenamed(AS_CENTRE))
    sites = geolocated.groupBy(*POSITION).agg(
        F.count("*").alias("n"),
        F.count("price").alias("n_priced"),
        F.sum(F.col("price").cast("double")).alias("prices"),
    )
    circle_keys = [*CENTRE, "radius_km"]
    totals = (
        radius_join(queries.select(*circle_keys).distinct(), sites)
        .groupBy(*circle_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "n_priced", "prices")),
            F.sum(F.col("distance") * F.col("n")).alias("distances"),
        )
    )
    # The totals include the requested listing itself, so subtract its contribution.
    n_others = F.col("n") - 1
    n_others_priced = F.col("n_priced") - F.col("price").isNotNull().cast("int")
    others_price_sum = F.col("prices") - F.coalesce("price", F.lit(0))
    return (
        lookup_join(queries, materialize(totals), circle_keys, "left")
        .fillna({"n": 1})
        .select(
            "request_id",
            n_others.alias("n_listings"),
            F.try_divide("distances", n_others).alias("avg_distance"),
            F.try_divide(others_price_sum, n_others_priced).alias("avg_price"),
        )
    )


def find_nearest_competitors(
    listings: DataFrame, k: int = 5, max_km: float = 10
) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours of the same room type within ``max_km``."""
    nearest = nearest_neighbours(listings, ["room_type"], k, max_km)
    return nearest.withColumnRenamed("neighbour_id", "rival_id")


def compute_comparable_price_gap(
    listings: DataFrame, radius_km: float = 1
) -> DataFrame:
    """Compare each positive price with the exact median for its room type within ``radius_km``."""
    site_keys = ["room_type", *POSITION]
    priced = materialize(
        listings.select("id", "price", *site_keys).where(F.col("price") > 0).dropna()
    )
    site_prices = priced.groupBy(*site_keys, "price").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    # Window partitions are bounded: a site has at most one row per whole-dollar price.
    site_prices = materialize(
        site_prices.withColumn(
            "centre", F.min("id").over(Window.partitionBy(*site_keys))
        )
    )
    centres = site_prices.where(F.col("id") == F.col("centre")).select(
        "centre", *site_keys
    )
    centres = centres.withColumnsRenamed(AS_CENTRE)
    histogram = radius_histogram(
        centres, site_prices.drop("centre"), ["room_type"], "price", radius_km
    )

    price_stats = materialize(
        _with_leave_one_out_stats(site_prices.drop("id", "n"), histogram)
    )
    return lookup_join(priced, price_stats, [*site_keys, "price"]).select(
        "id",
        "price",
        "n_comparables",
        "n_cheaper",
        "median_price",
        (F.col("price") / F.col("median_price")).alias("price_ratio"),
    )


def find_hotspots(
    listings: DataFrame, radius_km: float = 0.15, min_listings: int = 5
) -> DataFrame:
    """Cluster listings by density, assigning ``kind`` (core, border, noise) and ``hotspot_id``."""
    clusters = density_clusters(listings, radius_km, min_listings)
    return clusters.withColumnRenamed("cluster", "hotspot_id")


def _with_leave_one_out_stats(
    site_prices: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Add ``n_comparables``, ``n_cheaper`` and ``median_price`` to each (centre, price) row.

    All listings at a centre share one histogram. To exclude a listing from its own median,
    lookups at or after its position in the sorted prices are shifted up by one.
    """
    centre_window = Window.partitionBy("centre")
    cheaper_window = centre_window.orderBy("price").rangeBetween(
        Window.unboundedPreceding, -1
    )
    n_comparables = F.col("n_total") - 1

    def price_at(position: Column) -> Column:
        return histograms.value_at("price", position).over(centre_window)

    def comparable_price_at(position: Column) -> Column:
        return F.when(position <= F.col("n_cheaper"), price_at(position)).otherwise(
            price_at(position + 1)
        )

    median = sum(
        comparable_price_at(position) / 2
        for position in histograms.median_positions(n_comparables)
    )
    # Union the site prices into the histogram as zero-weight rows so they do not affect the counts.
    combined = site_prices.withColumn("n", F.lit(0)).unionByName(
        histogram, allowMissingColumns=True
    )
    return (
        histograms.with_cumulative_counts(combined, ["centre"], "price", "n")
        .withColumn("n_cheaper", F.coalesce(F.sum("n").over(cheaper_window), F.lit(0)))
        .withColumn("median_price", F.when(n_comparables > 0, median))
        .where(F.col("n") == 0)
        .select(
            *site_prices.columns,
            n_comparables.alias("n_comparables"),
            "n_cheaper",
            "median_price",
        )
    )
