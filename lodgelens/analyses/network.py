"""Graph analyses of guests, listings and hosts connected by reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.listings import join_listings
from lodgelens.operators.cooccurrence import related_items
from lodgelens.operators.graph import bipartite_pagerank, connected_components
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize


def find_co_booked_listings(
    reviews: DataFrame, listings: DataFrame, k: int = 10
) -> DataFrame:
    """Find each listing's top ``k`` related listings by number of shared guests (minimum two)."""
    interactions = _get_guest_listing_edges(reviews, listings).toDF("user", "item")
    return related_items(interactions, k).toDF(
        "id", "rank", "other_id", "shared_guests", "jaccard"
    )


def compute_listing_pagerank(
    reviews: DataFrame, listings: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each reviewed listing's ``n_guests`` and PageRank in the guest-listing graph."""
    scores = bipartite_pagerank(
        _get_guest_listing_edges(reviews, listings),
        "listing_id",
        "reviewer_id",
        iterations,
    )
    return scores.toDF("id", "n_guests", "score")


def find_host_communities(
    reviews: DataFrame, listings: DataFrame, min_reviews: int = 2
) -> DataFrame:
    """Find connected components of hosts linked by shared guests.

    A guest-host edge requires at least ``min_reviews`` reviews. Each community is identified by
    its lowest ``host_id``, and its size is reported as ``n_hosts`` and ``n_guests``.
    """
    guest_host_edges = materialize(
        join_listings(
            reviews.select("id", "listing_id", "reviewer_id"), listings, "host_id"
        )
        .groupBy("reviewer_id", "host_id")
        .agg(F.count_distinct("id").alias("n_reviews"))
        .where(F.col("n_reviews") >= min_reviews)
    )
    # Connect each guest's hosts to the one with the lowest ID, which eliminates the guest vertices.
    guests = materialize(
        guest_host_edges.groupBy("reviewer_id").agg(
            F.min("host_id").alias("first_host")
        )
    )
    host_edges = lookup_join(guest_host_edges, guests, ["reviewer_id"]).select(
        "host_id", "first_host"
    )
    hosts = materialize(
        connected_components(host_edges.toDF("a", "b")).toDF("host_id", "community_id")
    )
    community_sizes = (
        hosts.join(
            guests.groupBy(F.col("first_host").alias("host_id")).count(),
            "host_id",
            "left",
        )
        .groupBy("community_id")
        .agg(F.count("*").alias("n_hosts"), F.sum("count").alias("n_guests"))
    )
    return lookup_join(hosts, materialize(community_sizes), ["community_id"])


def _get_guest_listing_edges(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    return join_listings(reviews.select("reviewer_id", "listing_id"), listings)
