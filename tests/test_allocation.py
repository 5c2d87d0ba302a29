"""Tests that block-wise allocation matches processing the requests sequentially."""

import random
from collections import defaultdict

import pytest

from lodgelens.analyses.alternatives.allocation import allocate_listings
from lodgelens.analyses.alternatives.recommender import Recommender
from lodgelens.plans.alternatives import allocate_alternatives
from tests.comparison import assert_same_rows, fetch_rows, create_df

LISTING_SCHEMA = (
    "id long, name string, room_type string, price long, latitude double, longitude double, "
    "amenities string"
)
CALENDAR_SCHEMA = "listing_id long, date string, available string"
REQUEST_SCHEMA = (
    "request_id long, requested_at long, listing_id long, date string, price_pct int, max_km int, "
    "top_n int"
)


def allocate_sequentially(requests, candidates):
    """Assign each ``(request_id, date)``, in order, its first available candidate.

    ``candidates`` maps each request ID to a ranked list of ``(id, price, distance)``.
    """
    allocated = set()
    for request_id, date in requests:
        for rank, (listing_id, *details) in enumerate(candidates[request_id], 1):
            if (listing_id, date) not in allocated:
                allocated.add((listing_id, date))
                yield request_id, "placed", listing_id, rank, *details
                break
        else:
            yield request_id, (
                "all_taken" if candidates[request_id] else "no_candidate"
            ), *[None] * 4


def test_allocation_matches_sequential_reference(spark, either_dir):
    candidates_sql = """
        SELECT request_id, id, price, distance FROM candidates WHERE origin = 'recorded'
        ORDER BY number_of_common_amenities DESC NULLS LAST, id
    """
    candidates = defaultdict(list)
    for request_id, *candidate in fetch_rows(either_dir, candidates_sql):
        candidates[request_id].append(candidate)
    requests = fetch_rows(
        either_dir, "SELECT request_id, date FROM requests ORDER BY requested_at, 1"
    )
    assert_same_rows(
        allocate_alternatives(spark, either_dir),
        allocate_sequentially(requests, candidates),
    )


@pytest.mark.parametrize("block_size", [20, 1024])
def test_handles_cross_block_contention_and_exhausted_candidates(spark, block_size):
    rng = random.Random(3)
    dates = ["2016-12-29", "2016-12-30"]
    amenities = {
        listing_id: set(rng.sample("abcdef", rng.randint(1, 5)))
        for listing_id in range(30)
    }
    listings = [
        (n, None, "Room", 100 + n, 1.0, 1.0, ",".join(a)) for n, a in amenities.items()
    ]
    calendar = [
        (listing_id, date, "f") for listing_id in amenities for date in dates
    ] * 2
    anchor_ids = [0] * 15 + [rng.randrange(32) for _ in range(39)] + [99]
    requests = [
        (
            n,
            rng.randrange(20),
            anchor_id,
            dates[n % 8 == 0],
            rng.choice([0, 10, 50, 50]),
            1,
            0,
        )
        for n, anchor_id in enumerate(anchor_ids)
    ]

    candidates = {}
    for request_id, _, anchor_id, _, price_pct, _, _ in requests:
        other_ids = amenities.keys() - {anchor_id} if anchor_id in amenities else []
        ranked = sorted(
            other_ids, key=lambda n: (-len(amenities[n] & amenities[anchor_id]), n)
        )
        price_limit = (100 + anchor_id) * (100 + price_pct)
        candidates[request_id] = [
            (n, 100 + n, 0.0) for n in ranked if 100 * (100 + n) < price_limit
        ]
    sorted_requests = [
        (r[0], r[3]) for r in sorted(requests, key=lambda r: (r[1], r[0]))
    ]
    expected = list(allocate_sequentially(sorted_requests, candidates))
    assert {row[1] for row in expected} == {"placed", "all_taken", "no_candidate"}

    recommender = Recommender(
        create_df(spark, listings, LISTING_SCHEMA),
        create_df(spark, calendar, CALENDAR_SCHEMA),
    )
    requests_with_duplicates = create_df(spark, requests + requests[:5], REQUEST_SCHEMA)
    assert_same_rows(
        allocate_listings(
            recommender, requests_with_duplicates, block_size, spare_choices=3
        ),
        expected,
    )


def test_no_requests(spark):
    recommender = Recommender(
        create_df(spark, [], LISTING_SCHEMA), create_df(spark, [], CALENDAR_SCHEMA)
    )
    assert allocate_listings(
        recommender, create_df(spark, [], REQUEST_SCHEMA)
    ).isEmpty()
