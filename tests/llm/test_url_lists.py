"""Tests for point-in-time blocklist lookups against a per-capture replay of the list."""

from datetime import UTC, datetime
from itertools import product
from random import Random

from pyspark.sql import functions as F

from lodgelens.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from lodgelens.llm.urls import host_of, path_of, site_of, suffix_of
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import assert_runs_in_the_jvm

ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def reference_block_status(entries, host, path, as_of):
    """Return ``(blocked, pattern, category)`` for a URL as of the given timestamp."""
    latest = {
        entry[0]: entry
        for entry in sorted(entries, key=lambda e: e[3])
        if entry[3] <= as_of
    }
    matches = [(0, 0, False, None, None)]
    for pattern, action, category, _, expires_at in latest.values():
        rule_host, slash, rule_path = pattern.partition("/")
        is_match = f".{host}".endswith(f".{rule_host}") and f"{path}/".startswith(
            f"{slash}{rule_path}/"
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or as_of < expires_at)
        ):
            matches.append(
                (len(rule_host), len(pattern), action == "block", pattern, category)
            )
    return max(matches)[2:]


def test_parses_url_components(spark):
    # The URLs and credentials are made up.
    cases = [
        (
            "HTTPS://me:pw@W.X.CO.uk.:8080/A/b?q=/c#d",
            "w.x.co.uk",
            "/A/b",
            "x.co.uk",
            "co.uk",
        ),
        ("a.b.example/x@y", "a.b.example", "/x@y", "b.example", "example"),
        ("http://192.0.2.1?x", "192.0.2.1", "", "192.0.2.1", ""),
        ("//[::1]:80/", "[::1]", "/", "[::1]", ""),
        (None, "", "", "", ""),
    ]
    url = F.col("url")
    components = [
        host_of(url),
        path_of(url),
        site_of(host_of(url)),
        suffix_of(host_of(url)),
    ]
    assert_same_rows(
        create_df(spark, cases, "url string").select(url, *components), cases
    )


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("A.example/", "block", "spam", day(1), day(9)),
        ("a.example", "block", "spam", day(1), day(9)),
        ("a.example", "remove", None, day(4), None),
        ("http://a.example", "block", "fraud", day(6), day(8)),
        ("a.example", "remove", None, day(20), None),
        ("a.example", "block", None, day(20), None),
        ("b.example/x", "block", "stale", day(5), day(5)),
        (None, "block", "x", day(1), None),
        ("c.example", None, "x", day(1), None),
        ("c.example", "block", "x", None, None),
    ]
    assert_same_rows(
        validity_intervals(create_df(spark, entries, ENTRY_SCHEMA)),
        [
            ("a.example", "block", "spam", day(1), day(4)),
            ("a.example", "block", "fraud", day(6), day(8)),
            ("a.example", "block", None, day(20), None),
        ],
    )


def test_flags_captures_as_of_fetch_time(spark_in_slices):
    rng = Random(1)
    hosts = ["a.example", "m.a.example", "x.m.a.example", "ma.example", "b.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    pattern_days = [
        (host + path, n) for host in hosts for path in paths for n in range(1, 25)
    ]
    entries = [
        (pattern, rng.choice(ACTIONS), f"c{n}", day(n), rng.choice([None, day(n + 3)]))
        for pattern, n in rng.sample(pattern_days, 60)
    ]
    expected = [
        (
            f"https://{host}{path}?z",
            day(n),
            *reference_block_status(entries, host, path, day(n)),
        )
        for host, path, n in product(hosts, paths, range(1, 31))
    ]
    captures = create_df(spark_in_slices, expected, CAPTURE_SCHEMA)
    flagged = flag_blocked_captures(
        captures, create_df(spark_in_slices, entries, ENTRY_SCHEMA)
    )
    actual = flagged.select(
        "url", "fetched_at", "blocked", "listing.pattern", "listing.category"
    )
    assert_same_rows(actual, expected)
    assert_runs_in_the_jvm(flagged)


def test_handles_edge_case_captures_and_empty_tables(spark):
    long_url = "http://" + "x." * 20_000 + "a.example" + "/y" * 20_000
    rows = [(None, day(2), False), ("", day(2), False), ("a.example", None, False)]
    rows += [("::%", day(2), False)]
    rows += [
        ("a.example", day(2), True),
        ("a.example", day(2), True),
        (long_url, day(2), True),
    ]
    captures = create_df(spark, rows, CAPTURE_SCHEMA)
    captures = captures.selectExpr("*", "1 AS pattern", "2 AS doc", "3 AS blocked")
    entries = create_df(
        spark, [("a.example", "block", None, day(1), None)], ENTRY_SCHEMA
    )
    expected = [(url, fetched_at, 1, 2, blocked) for url, fetched_at, blocked in rows]
    assert_same_rows(flag_blocked_captures(captures, entries).drop("listing"), expected)
    assert flag_blocked_captures(captures, entries.limit(0)).where(
        "NOT blocked"
    ).count() == len(rows)
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()
