"""Scalability tests for shuffle volume, materialized row counts and rows per task."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives import recommender
from lodgelens.analyses.alternatives.allocation import allocate_listings
from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.keywords import extract_review_keywords
from lodgelens.analyses.profile import audit_join_keys
from lodgelens.jobs.loading import load_calendar
from lodgelens.models.neighbourhood import predict_neighbourhoods
from lodgelens.operators.best_nearby import BestNearby
from lodgelens.operators.best_sums import top_items_by_total_score
from lodgelens.runtime import tasks
from lodgelens.runtime.scratch import materialize
from lodgelens.streaming.requests import AlternativesService
from tests.brute_force import distance_km
from tests.comparison import assert_same_rows
from tests.measuring import rows_moved
from tests.test_query_plans import plan


def test_top_items_prunes_long_score_list_shared_by_all_users(spark):
    item_scores = spark.range(100, 1100).selectExpr(
        "0L AS item", "id AS other", "2000 - id AS score"
    )
    user_items = spark.range(1600).selectExpr("id div 8 AS user", "id % 8 AS item")
    with rows_moved(spark) as metrics:
        actual = top_items_by_total_score(user_items, item_scores, n=3).collect()
    expected = [
        (user, 100 + i, 1900 - i, i + 1) for user in range(200) for i in range(3)
    ]
    assert_same_rows(actual, expected)
    assert metrics["stored"] < 15_000


def make_dense_listings(spark, n_listings):
    """Create synthetic listings about a metre apart and a calendar with one available night each."""
    listings = spark.range(n_listings).selectExpr(
        "id",
        "'Flat' AS name",
        "'Private room' AS room_type",
        "100L AS price",
        "10.07d + id * 1e-5 AS latitude",
        "20.1d AS longitude",
        "concat('tv,tv,extra', id % 100) AS amenities",
        "concat('quiet view', id % 100) AS description",
    )
    calendar = listings.selectExpr(
        "id AS listing_id", "'2017-01-01' AS date", "'f' AS available"
    )
    return listings, calendar


def make_requests(spark, *radii):
    """Create one request per radius for two alternatives to listing 0, with the radius as its ID."""
    return spark.tvf.explode(F.lit(list(radii))).selectExpr(
        "bigint(col) AS request_id",
        "timestamp_seconds(col) AS requested_at",
        "0L AS listing_id",
        "'2017-01-01' AS date",
        "10 AS price_pct",
        "col AS max_km",
        "2 AS top_n",
    )


def test_descriptions_are_shuffled_once_for_all_radii(spark_at_scale):
    similarity = recommender.DESCRIPTION_SIMILARITY
    engine = recommender.Recommender(
        *make_dense_listings(spark_at_scale, 1000), likeness=similarity
    )
    with rows_moved(spark_at_scale) as metrics:
        recommendations = engine.answer(make_requests(spark_at_scale, 0, 1, 10, 50))
        actual = recommendations.select(
            "request_id", "rank", "id", "likeness"
        ).collect()
    assert_same_rows(
        actual, [(km, rank, 100 * rank, 1.0) for km in (1, 10, 50) for rank in (1, 2)]
    )
    assert metrics["shuffled"] < 1500


def test_request_batch_does_not_replicate_candidates_per_radius(
    spark_at_scale, tmp_path
):
    service = AlternativesService(
        spark_at_scale, str(tmp_path), *make_dense_listings(spark_at_scale, 1000)
    )
    with rows_moved(spark_at_scale) as metrics:
        service.absorb(make_requests(spark_at_scale, 0, 1, 10, 50), 0)
    expected = [(0, "none", []), *((km, "ok", [100, 200]) for km in (1, 10, 50))]
    assert sorted(map(tuple, service.result().collect())) == expected
    assert metrics["shuffled"] < 2500


def test_allocation_shuffles_each_candidate_once(spark_at_scale):
    engine = recommender.Recommender(*make_dense_listings(spark_at_scale, 2000))
    with rows_moved(spark_at_scale) as metrics:
        allocations = allocate_listings(
            engine, make_requests(spark_at_scale, 1, 10, 50)
        )
        actual = allocations.select("request_id", "listing_id", "choice").collect()
    assert_same_rows(actual, [(1, 100, 1), (10, 200, 2), (50, 300, 3)])
    assert metrics["shuffled"] < 4000


def test_dense_area_search_materializes_only_results(spark):
    engine = recommender.Recommender(*make_dense_listings(spark, 3000))
    requests = make_requests(spark, 1, 2, 5).withColumn("top_n", F.lit(20))
    with rows_moved(spark) as metrics:
        recommendations = engine.answer_in_full(requests)
        actual = recommendations.select(
            "request_id", "rank", "listing_id", "number_of_common_amenities"
        )
    expected = []
    for km in (1, 2, 5):
        nearby_ids = [
            n for n in range(1, 3000) if distance_km((0, 0), (n * 1e-5, 0)) <= km
        ]
        top_matches = sorted((-2 - (n % 100 == 0), n) for n in nearby_ids)[:20]
        expected += [
            (km, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_matches, 1)
        ]
    assert_same_rows(actual, expected)
    assert metrics["stored"] < 100


def test_booked_listings_are_not_replicated_to_many_small_grid_cells(spark_at_scale):
    listings, calendar = make_dense_listings(spark_at_scale, 200)
    calendar = calendar.withColumn(
        "available", F.expr("if(listing_id < 100, 't', 'f')")
    )

    def count_shuffled_rows(km):
        with rows_moved(spark_at_scale) as metrics:
            alternatives = recommender.find_alternatives_for_booked(
                listings, calendar, "2017-01-01", 10, km, 1
            )
            actual = alternatives.select("anchor_id", "listing_id").collect()
        assert_same_rows(actual, [(n, n + 100) for n in range(100)])
        return metrics["shuffled"]

    assert count_shuffled_rows(2.5) < 1.1 * count_shuffled_rows(2.7)


def max_planned_partitions(df):
    """Return the largest explicit repartition count in the query plan of ``df``, or 0 if none."""
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan(df))), default=0
    )


def test_keyword_ranking_partitions_scale_with_term_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    comments_expr = "concat('a b c d own', id) AS comments"
    reviews = spark.range(40).selectExpr("id", "id AS listing_id", comments_expr)
    actual = extract_review_keywords(reviews.union(reviews), k=1)
    assert_same_rows(actual, [(n, 1, f"own{n}", 8.0) for n in range(40)])
    assert max_planned_partitions(actual) >= 20


def test_candidate_is_materialized_once_regardless_of_calendar_length(spark):
    listings, calendar = make_dense_listings(spark, 300)
    days = F.explode(F.expr("sequence(date '2016-12-01', date '2017-11-30')"))
    calendar = calendar.withColumn("day", days).withColumn(
        "date", F.col("day").cast("string")
    )
    calendar = calendar.where("listing_id != 100 OR date != '2017-01-03'")
    with rows_moved(spark) as metrics:
        engine = recommender.Recommender(listings, calendar, CandidateRules(nights=3))
    actual = engine.answer(make_requests(spark, 1)).select("rank", "id")
    assert_same_rows(actual, [(1, 200), (2, 1)])
    assert metrics["stored"] == 2 * 300


def test_calendar_load_partitions_scale_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    tsv_rows = "".join(f"{n % 150}\t2017-01-01\tt\n" for n in range(200))
    (tmp_path / "calendar_days.tsv").write_text(
        f"listing_id\tdate\tavailable\n{tsv_rows}"
    )
    counts = load_calendar(spark, str(tmp_path), str(tmp_path / "stored"))
    assert_same_rows(counts, [(date(2017, 1, 1), 200, 150, 200)])
    assert max_planned_partitions(counts) >= 20


def test_join_key_audit_partitions_scale_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    df = spark.range(200).selectExpr("id % 150 AS id", "id % 100 AS listing_id")
    counts = audit_join_keys(df, ["id"], "listing_id", spark.range(10, 105))
    assert max_planned_partitions(counts) >= 20
    assert_same_rows(counts, [(200, 20, 50, 50, 5)])


def test_neighbourhood_vote_partitions_scale_with_labels_per_cell(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 400)
    listings = make_dense_listings(spark, 100)[0].withColumns(
        {"held_out": F.lit(False), "latitude": F.lit(1.0)}
    )
    mapping = listings.selectExpr("id", "string(least(id, 9)) AS neighbourhood")
    predictions = predict_neighbourhoods(listings, mapping)
    assert max_planned_partitions(predictions) >= 20
    assert_same_rows(
        predictions.select("id", "predicted"), [(n, "9") for n in range(100)]
    )


def make_available_calendar(calendar, end_date):
    """Repeat each ``calendar`` row for every night from 2016-12-01 to ``end_date``, inclusive."""
    days = F.explode(F.expr(f"sequence(date '2016-12-01', date '{end_date}')"))
    return calendar.withColumn("day", days).withColumn(
        "date", F.col("day").cast("string")
    )


def test_service_shuffles_one_calendar_row_per_listing(spark_at_scale, tmp_path):
    listings, calendar = make_dense_listings(spark_at_scale, 1000)
    listings = materialize(listings.coalesce(1))
    calendar = materialize(make_available_calendar(calendar, "2017-11-30").coalesce(1))
    with rows_moved(spark_at_scale) as metrics:
        service = AlternativesService(spark_at_scale, str(tmp_path), listings, calendar)
    service.absorb(make_requests(spark_at_scale, 1), 0)
    assert list(map(tuple, service.result().collect())) == [(1, "ok", [100, 200])]
    assert metrics["shuffled"] < 3000


@pytest.mark.parametrize("nights", [1, 3])
def test_multi_year_calendar_preserves_all_available_nights(spark, nights):
    listings, calendar = make_dense_listings(spark, 2)
    calendar = make_available_calendar(calendar, "2023-12-31")
    days = calendar.where("listing_id = 0").selectExpr(
        "unix_date(day) AS request_id", "date"
    )
    requests = days.crossJoin(make_requests(spark, 1).drop("request_id", "date"))
    recommendations = recommender.Recommender(
        listings, calendar, CandidateRules(nights=nights)
    ).answer(requests)
    assert recommendations.count() == days.count() - (nights - 1)


def test_dense_area_is_scored_in_slices_with_ties_broken_by_lowest_id(spark):
    def make_constant_scorer(searches, points):
        return lambda row, point_slice, mask: (
            point_slice.start + mask.nonzero()[0],
            np.ones(mask.sum()),
        )

    # Listing 100 lies 0.1 mm outside the search radius.
    radius = distance_km((0, 0), (900e-5, 0)) - 1e-7
    search_area_exprs = [
        "10.08d AS centre_lat",
        "20.1d AS centre_lon",
        f"{radius}d AS radius_km",
    ]
    searches = spark.range(1).selectExpr(
        "id AS search", "3L AS depth", *search_area_exprs
    )
    actual = BestNearby(make_dense_listings(spark, 3000)[0], []).find_rated(
        searches, make_constant_scorer
    )
    assert_same_rows(actual.select("place", "id"), [(1, 101), (2, 102), (3, 103)])


def test_alternatives_are_shuffled_once_and_never_materialized(spark_at_scale):
    listings, calendar = make_dense_listings(spark_at_scale, 200)
    calendar = calendar.withColumn(
        "available", F.expr("if(listing_id < 100, 't', 'f')")
    )
    with rows_moved(spark_at_scale) as metrics:
        alternatives = recommender.find_alternatives_for_booked(
            listings, calendar, "2017-01-01", n=50
        )
        actual = alternatives.select("anchor_id", "rank", "listing_id").collect()
    expected = []
    for anchor_id in range(100):
        ranked_ids = sorted(range(100, 200), key=lambda n: n != anchor_id + 100)
        expected += [(anchor_id, rank, n) for rank, n in enumerate(ranked_ids[:50], 1)]
    assert_same_rows(actual, expected)
    assert metrics.total() < 2 * len(expected)


def test_shared_search_split_across_tasks_serves_all_requests(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 40)
    request_limits = spark.range(90).selectExpr(
        "id AS request_id", "int(id % 3) AS top_n"
    )
    requests = request_limits.crossJoin(
        make_requests(spark, 1).drop("request_id", "top_n")
    )
    actual = recommender.Recommender(*make_dense_listings(spark, 300)).answer(requests)
    expected = [
        (n, rank, 100 * rank) for n in range(90) for rank in range(1, n % 3 + 1)
    ]
    assert_same_rows(actual.select("request_id", "rank", "id"), expected)


def test_stays_spanning_periods_are_matched_from_one_row_per_listing(spark_at_scale):
    listings, calendar = make_dense_listings(spark_at_scale, 1000)
    listings = materialize(listings.coalesce(1))
    calendar = materialize(make_available_calendar(calendar, "2017-11-30").coalesce(1))
    # A new period starts on 2017-02-23, so a stay from the previous night crosses the boundary.
    calendar = calendar.where("listing_id != 100 OR date != '2017-02-23'")
    with rows_moved(spark_at_scale) as metrics:
        engine = recommender.Recommender(listings, calendar, CandidateRules(nights=3))
    requests = make_requests(spark_at_scale, 1).withColumn("date", F.lit("2017-02-22"))
    assert_same_rows(engine.answer(requests).select("rank", "id"), [(1, 200), (2, 300)])
    assert metrics["shuffled"] < 3000
