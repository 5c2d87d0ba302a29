"""Tests for catalog queries on small inputs, with results hand-computed from the query rules."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgelens import cli
from lodgelens.plans.catalog import all_queries
from tests.comparison import TABLES, assert_same_rows

# Great-circle distance spanned by 0.01 degrees.
STEP_KM = 1.112263425711


@pytest.fixture
def check(spark, data_dir, tmp_path):
    """Return a helper that runs a query and asserts that it returns the expected rows.

    Each input table is a string of column names followed by rows. Omitted columns are null.
    """

    def assert_query_result(query, expected, **tables):
        for name in TABLES:
            columns, *rows = tables.get(name, [""])
            records = [dict(zip(columns.split(), row)) for row in rows]
            schema = pq.read_schema(f"{data_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        assert_same_rows(all_queries()[query](spark, str(tmp_path)), expected)

    return assert_query_result


def calendar(*specs):
    """Build a January 2017 calendar table from ``(listing_id, available, days)`` tuples."""
    rows = [
        (listing_id, f"2017-01-{day:02}", flag)
        for listing_id, flag, days in specs
        for day in days
    ]
    return ["listing_id date available", *rows]


def make_squares_geojson(**west_lon_by_name):
    """Build a GeoJSON boundary table of named 0.1-degree squares just north of the equator."""
    features = [
        {
            "properties": {"neighbourhood": name},
            "geometry": {
                "type": "Polygon",
                "coordinates": [
                    [[west, 0], [west + 0.1, 0], [west + 0.1, 0.1], [west, 0.1]]
                ],
            },
        }
        for name, west in west_lon_by_name.items()
    ]
    return ["city geojson", ("A", json.dumps({"features": features}))]


def at(day):
    return datetime(2017, 1, day, tzinfo=UTC)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("neighbourhood_market_report", ("A", "N", 2, None, 0.13125, 5, None)),
        ("stream_city_market", ("A", 2, None, 5)),
    ],
)
def test_nights_round_half_up(check, query, expected):
    listings = ["id city reviews_per_month latitude longitude"]
    listings += [(1, "A", "0.09", "0.05", "0.05"), (2, "A", "0.1725", "0.05", "0.05")]
    updates = ["update_id id scraped_at removed", (1, 3, at(1), True)]
    tables = {
        "listings": listings,
        "boundary_files": make_squares_geojson(N=0),
        "listing_updates": updates,
    }
    check(query, [expected], **tables)


def test_booked_stretches(check):
    # Any stay of 61 or more nights crosses a 60-day block boundary.
    long_stay = [(2, str(date(2017, 2, 1) + timedelta(n)), "t") for n in range(130)]
    check(
        "booked_stretches",
        [
            (1, date(2017, 1, 1), date(2017, 1, 3), 3, 30),
            (1, date(2017, 1, 5), date(2017, 1, 5), 1, 10),
            (1, date(2017, 1, 7), date(2017, 1, 7), 1, 10),
            (2, date(2017, 2, 1), date(2017, 6, 10), 130, None),
        ],
        listings=["id price", (1, "$10.99"), (2, "ten")],
        calendar_days=calendar(
            (1, "t", [1, 2, 2, 3, 5, 7, 32]), (1, "f", [2, 4]), (1, "T", [6])
        )
        + [*long_stay, (9, "2017-01-01", "t")],
    )


def test_daily_occupancy(check):
    check(
        "daily_occupancy",
        [
            (None, date(2017, 1, 1), 2, 2, 1.0, 10, 1.0),
            (None, date(2017, 1, 7), 2, 1, 0.5, 0, 0.75),
            (None, date(2017, 1, 8), 1, 0, 0.0, 0, 1 / 3),
        ],
        listings=["id price", (1, "$10"), (2, None)],
        calendar_days=calendar(
            (1, "t", [1, 1]), (1, "f", [1, 7, 8]), (2, "t", [1, 7]), (9, "t", [2])
        ),
    )


LISTINGS = [
    "id room_type price latitude longitude amenities",
    (1, "Flat", "$100", "0", "0", "{TV,Wifi}"),
    (2, "Flat", "$109", "0", "0.01", "{TV}"),
    (3, "Flat", "$110", "0", "0.01", "{TV,Wifi}"),
    (4, "Flat", "$50", "0.01", "0", "{TV,Wifi}"),
    (5, "Flat", "$50", "0.01", "0", None),
    (6, "Flat", "$50", "0.02", "0", "{TV,Wifi}"),
    (7, "Flat", "$50", None, None, "{TV,Wifi}"),
    (8, "Flat", "$50", "0", "0", "{TV,Wifi}"),
    (9, "Tent", "$50", "0", "0", "{TV,Wifi}"),
]
LISTING_CALENDAR = calendar(
    *((listing_id, "f", [1, 2, 3]) for listing_id in (1, 2, 3, 5, 6, 7, 9)),
    (2, "t", [2]),
    (4, "f", [1, 1, 3]),
    (8, "t", [1]),
)
REQUESTS = [
    "request_id listing_id date price_pct max_km top_n",
    *[(1, 1, "2017-01-01", 10, 2, 5)] * 2,
    (2, 99, "2017-01-01", 10, 2, 5),
    (3, 1, "01/01/2017", 10, 2, 5),
]


def test_alternatives_for_stay(check):
    check(
        "alternatives_for_stay",
        [(1, 1, 2, 1, STEP_KM, 327), (1, 2, 5, None, STEP_KM, 150)],
        listings=LISTINGS,
        calendar_days=LISTING_CALENDAR,
        alternative_requests=REQUESTS,
    )


def test_candidate_counts(check):
    check(
        "alternative_candidate_counts",
        [(1, 7, 6, 5, 3), (2, 0, 0, 0, 0), (3, 7, 6, 0, 0)],
        listings=LISTINGS,
        calendar_days=LISTING_CALENDAR,
        alternative_requests=REQUESTS,
    )


def test_income_concentration(check):
    # For incomes of 10, 20, 30 and 40, absolute differences over all ordered pairs sum to 200.
    listing_rows = [(n, n, "A", f"${5 * n}") for n in range(5)]
    check(
        "host_income_concentration",
        [("A", 4, 100, 0.9, 0.2, 0.25)],
        listings=["id host_id city price", *listing_rows, (5, 2, "B", "$7")],
        calendar_days=calendar(*((n, "t", [1, 1]) for n in range(5))),
    )


def test_price_history(check):
    updates = [(1, 1, at(2), False, "$10.50"), (3, 1, at(3), False, "$30")]
    updates += [(2, 1, at(3), False, "$20"), (7, 2, at(1), True, None)]
    updates += [
        (5, 1, at(5), False, "free"),
        (4, 1, at(6), False, None),
        (6, 1, at(4), True, None),
    ]
    check(
        "listing_price_history",
        [
            (1, 1, 10, False, None, at(3)),
            (1, 2, 30, False, at(3), at(4)),
            (1, 3, None, True, at(4), at(5)),
            (1, 4, None, False, at(5), None),
            (2, 1, None, True, at(1), None),
        ],
        listings=["id price", (1, "$10")],
        listing_updates=["update_id id scraped_at removed price", *updates * 2],
    )


def test_guest_city_moves(check):
    review_rows = [
        (2, 2, 7, "2016-01-01"),
        (1, 1, 7, "2016-01-01"),
        (3, 3, 7, "2016-01-02"),
    ]
    review_rows += [(4, 2, 7, "2016-01-05"), (5, 1, 7, "2016-02-30")]
    review_rows += [
        (6, 1, 8, "2016-02-27"),
        (7, 2, 8, "2016-03-01"),
        (8, 9, 8, "2016-03-02"),
    ]
    check(
        "guest_city_moves",
        [("A", "B", 2, 2, 1.5), ("B", "B", 1, 1, 4.0)],
        listings=["id city", (1, "A"), (2, "B"), (3, None)],
        reviews=["id listing_id reviewer_id date", *review_rows * 2],
    )


def test_nearest_neighbourhood(check):
    listing_rows = [(1, "0.05", "0.05"), (2, "-0.002", "0.05"), (3, "-0.009", "0.05")]
    listing_rows += [(4, "-0.003", "0.104"), (5, "-0.001", "0.15"), (6, None, "0")]
    check(
        "nearest_neighbourhood",
        [(2, "West", 222), (3, None, None), (4, "East", 556), (5, "East", 111)],
        listings=["id latitude longitude", *listing_rows],
        boundary_files=make_squares_geojson(West=0, East=0.108),
    )


def test_integrity_audit(check):
    check(
        "input_integrity_audit",
        [("calendar_days", 5, 2, 2, 1, 1), ("reviews", 3, 0, 2, 1, 1)]
        + [("neighbourhood_map", 0, 0, 0, 0, 2)],
        listings=["id", (1,), (2,)],
        calendar_days=calendar((1, "t", [1, 2]), (1, None, [1]), (9, "f", [1, 1])),
        reviews=["id listing_id comments", (5, 2, None), (5, 2, None), (5, 2, "")],
    )


def test_revenue_is_restated_from_midnight_after_each_scrape(check):
    def make_timestamp(day, second=0):
        return datetime(2017, 1, day, 0, 0, second, tzinfo=UTC)

    check(
        "revenue_restatement",
        [
            # Listing 1 is restated at 100, 120 (two rows), 120, 0 and 90; listing 2 gains one night.
            ("A", date(2017, 1, 1), 600, 50, 40, 100, 590),
            ("New", date(2017, 1, 1), 0, 0, 70, 0, 70),
        ],
        listings=[
            "id city price",
            (1, "A", "$100.99"),
            (2, "A", "free"),
            (4, "B", None),
        ],
        calendar_days=calendar(
            (1, "t", [1, 2, 2, 3, 4, 31, 32]),
            (1, "f", [5]),
            (2, "t", [1, 9]),
            (3, "t", [1, 9]),
            (4, "t", [1]),
        ),
        listing_updates=[
            "update_id id scraped_at removed city price",
            (2, 1, make_timestamp(2), False, "Moved", "$120"),
            (1, 1, make_timestamp(2), False, "Moved", "$999"),
            (3, 1, make_timestamp(3, second=1), True, None, "$5"),
            (4, 1, make_timestamp(31), False, "A", "$90"),
            (5, 2, make_timestamp(5), False, "A", "$40"),
            (6, 3, make_timestamp(5), False, "New", "$70"),
            (6, 3, make_timestamp(5), False, "New", "$70"),
        ],
    )


def test_flexible_stay_requires_five_consecutive_available_days_in_period(
    check, spark, tmp_path
):
    expected = [
        ("A", 1, 2, date(2017, 1, 4), 1, 250),
        ("A", 2, 1, date(2017, 1, 1), 2, 550),
        (None, 1, 6, date(2017, 1, 1), 1, 5),
    ]
    prices = {1: "$110.99", 2: "$50", 3: "$20", 4: "$111", 5: "$0.00"}
    check(
        "flexible_stay_search",
        expected,
        listings=[
            "id city price",
            *((n, "A", p) for n, p in prices.items()),
            (6, None, "$1"),
        ],
        calendar_days=calendar(
            (1, "f", [1, 2, 3, 3, 4, 5, 6]),
            (1, "t", [3]),
            (2, "f", range(4, 12)),
            (3, "f", [0, 1, 2, 2, 3, 4, 6, 7]),
            *((listing_id, "f", range(1, 6)) for listing_id in (4, 5, 6)),
        ),
    )

    parameters = (
        "-p first_day:date 2016-12-19 -p last_day:date 2017-01-08 -p nights:int 5 "
        "-p budget:number 110.5 -p results:int 1"
    ).split()
    output_path = str(tmp_path / "found")
    cli.main(
        [
            "sql",
            str(tmp_path),
            "flexible_stay",
            "--parquet",
            "--save",
            output_path,
            *parameters,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path), [row for row in expected if row[1] == 1]
    )
