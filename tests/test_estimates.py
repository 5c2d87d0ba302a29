"""The approximate queries stay within their error bounds."""

from collections import defaultdict

import pytest

from lodgelens.plans import amenities, guests, keywords, profile
from tests.comparison import fetch_rows


def test_approx_column_profile(spark, either_dir):
    exact = {
        (table, column): stats
        for table in ("listings", "calendar_days", "reviews", "neighbourhood_map")
        for column, *stats in fetch_rows(
            either_dir,
            f"""SELECT column_name, count(*), count(*) - count(value), count(DISTINCT value)
                FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY 1""",
        )
    }
    rows = profile.approx_column_profile(spark, either_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        n_rows, n_null, n_distinct = exact[row[:2]]
        assert (row.n_rows, row.n_null) == (n_rows, n_null)
        assert row.approx_distinct == pytest.approx(n_distinct, rel=0.05)


def test_approx_distinct_guests(spark, either_dir):
    query = """
        SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1], city, month,
               count(*), count(DISTINCT reviewer_id)
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM bookings WHERE day IS NOT NULL)
        GROUP BY CUBE (city, month)"""
    exact = {row[:3]: row[3:] for row in fetch_rows(either_dir, query)}
    rows = guests.approx_distinct_guests(spark, either_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == len(exact)
    for row in rows:
        n_reviews, n_guests = exact[row[:3]]
        assert row.n_reviews == n_reviews
        assert row.approx_guests == pytest.approx(n_guests, rel=0.05)


def test_approx_frequent_terms(spark, either_dir):
    query = """
        SELECT lower(regexp_replace(piece, '[^a-zA-Z0-9-]', '', 'g')) AS term, count(*)
        FROM (SELECT unnest(regexp_split_to_array(comments, '[, ]')) AS piece FROM reviews)
        WHERE term <> '' GROUP BY term"""
    exact = dict(fetch_rows(either_dir, query))
    total = sum(exact.values())
    rows = keywords.approx_frequent_terms(spark, either_dir).collect()
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.total_terms == total
        assert exact[row.term] >= 0.001 * total
        assert abs(row.approx_count - exact[row.term]) <= 0.0005 * total


def test_approx_similar_amenities(spark, either_dir):
    listings = fetch_rows(
        either_dir, "SELECT id, room_type, items FROM homes WHERE room_type NOT NULL"
    )
    amenity_sets = {
        listing_id: set(items or []) - {""} for listing_id, _, items in listings
    }
    room_types = {
        listing_id: room_type
        for listing_id, room_type, _ in listings
        if amenity_sets[listing_id]
    }
    matches = defaultdict(list)
    for row in (
        amenities.approx_similar_amenities(spark, either_dir).sort("rank").collect()
    ):
        matches[row.id].append(row)
    assert set(matches) <= set(room_types)

    optimal_total = 0
    for listing_id, room_type in room_types.items():
        similarities = {
            peer: len(amenity_sets[listing_id] & amenity_sets[peer])
            / len(amenity_sets[listing_id] | amenity_sets[peer])
            for peer in room_types
            if peer != listing_id and room_types[peer] == room_type
        }
        optimal_total += sum(sorted(similarities.values())[-5:])
        rows = matches[listing_id]
        sort_keys = [(-row.similarity, row.peer_id) for row in rows]
        assert sort_keys == sorted(set(sort_keys)) and len(rows) <= 5
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert all(row.similarity == similarities[row.peer_id] for row in rows)
    assert (
        sum(row.similarity for rows in matches.values() for row in rows)
        >= 0.95 * optimal_total
    )
