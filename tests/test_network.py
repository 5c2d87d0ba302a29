"""Compare the graph queries with brute-force reference implementations."""

from collections import Counter

from lodgelens.plans import network
from tests import brute_force
from tests.comparison import assert_same_rows, fetch_rows


def test_host_communities_match_connected_components(spark, either_dir):
    edges = fetch_rows(
        either_dir,
        "SELECT host_id, reviewer_id FROM bookings GROUP BY ALL HAVING count(DISTINCT id) >= 2",
    )
    host_type, guest_type = 0, 1
    component_by_node = brute_force.components(
        ((host_type, a), (guest_type, b)) for a, b in edges
    )
    sizes = Counter(
        (node_type, community)
        for (node_type, _), (_, community) in component_by_node.items()
    )
    expected = [
        (node_id, community, sizes[host_type, community], sizes[guest_type, community])
        for (node_type, node_id), (_, community) in component_by_node.items()
        if node_type == host_type
    ]
    assert_same_rows(network.host_guest_communities(spark, either_dir), expected)


def test_popularity_rank_matches_reference_pagerank(spark, either_dir):
    visits = fetch_rows(
        either_dir, "SELECT DISTINCT listing_id, reviewer_id FROM bookings"
    )
    scores = brute_force.pagerank(
        [(("listing", a), ("guest", b)) for a, b in visits], 20
    )
    guest_counts = Counter(listing for listing, _ in visits)
    expected = [
        (listing, n, scores["listing", listing]) for listing, n in guest_counts.items()
    ]
    assert_same_rows(network.listing_popularity_rank(spark, either_dir), expected)
