"""The models beat simple baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.models.holdout import with_held_out
from lodgelens.models.neighbourhood import predict_neighbourhoods
from lodgelens.models.next_stay import recommend_next_stays
from lodgelens.models.occupancy import forecast_occupancy
from lodgelens.models.price import predict_prices
from lodgelens.models.room_type import ROOM_TYPES, predict_room_types
from lodgelens.models.topics import neighbourhood_topics
from lodgelens.plans import models
from lodgelens.sources.tables import ParquetTables
from tests.comparison import assert_same_rows, fetch_rows, create_df


def replace_holdout_labels(df, label_col, value):
    """Set ``label_col`` to ``value`` for held-out rows."""
    return df.withColumn(
        label_col, F.when(F.col("held_out"), value).otherwise(F.col(label_col))
    )


def test_price_model_beats_median_baseline(spark, data_dir):
    predictions = models.price_model(spark, data_dir).where("price > 0").toPandas()
    held_out = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]

    def mean_abs_log_error(prediction) -> float:
        return np.abs(np.log(prediction / held_out.price)).mean()

    assert mean_abs_log_error(held_out.predicted_price) <= 0.6 * mean_abs_log_error(
        training.price.median()
    )


def test_price_predictions_are_finite_and_ignore_holdout_labels(spark, awkward_dir):
    listings = with_held_out(ParquetTables(spark, awkward_dir).listings)
    predictions = predict_prices(listings).drop("price").collect()
    assert len(predictions) == listings.count()
    assert all(0 < row.predicted_price < np.inf for row in predictions)
    perturbed = predict_prices(replace_holdout_labels(listings, "price", 9999))
    assert_same_rows(perturbed.drop("price"), predictions)


def test_room_type_model_beats_majority_class_baseline(spark, data_dir):
    labelled = models.room_type_from_description(spark, data_dir).dropna().toPandas()
    held_out = labelled[labelled.held_out]
    majority_class = labelled[~labelled.held_out].label.mode()[0]
    baseline_accuracy = (held_out.label == majority_class).mean()
    assert (held_out.predicted == held_out.label).mean() >= baseline_accuracy + 0.25


def test_room_type_predictions_depend_only_on_description(spark, awkward_dir):
    listings = with_held_out(ParquetTables(spark, awkward_dir).listings)
    predictions = dict(predict_room_types(listings).select("id", "predicted").collect())
    descriptions = dict(
        fetch_rows(
            awkward_dir, "SELECT id, description FROM listings WHERE description <> ''"
        )
    )
    assert predictions.keys() == descriptions.keys() and set(
        predictions.values()
    ) <= set(ROOM_TYPES)
    assert len({(descriptions[n], predictions[n]) for n in descriptions}) == len(
        set(descriptions.values())
    )
    perturbed = predict_room_types(
        replace_holdout_labels(listings, "room_type", "Shared room")
    )
    assert_same_rows(perturbed.select("id", "predicted"), predictions.items())


def test_neighbourhood_model_meets_holdout_accuracy_threshold(spark, data_dir):
    held_out = (
        models.fill_missing_neighbourhoods(spark, data_dir).where("held_out").collect()
    )
    assert (
        np.mean([row.predicted == row.declared for row in held_out if row.declared])
        >= 0.6
    )


def test_neighbourhood_predictions_ignore_holdout_labels(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)
    listings = with_held_out(tables.listings)
    mapping = with_held_out(tables.neighbourhood_map)
    predictions = predict_neighbourhoods(listings, mapping)
    query = """
        SELECT id, id % 5 = 0, if(count(DISTINCT neighbourhood) = 1, min(neighbourhood), NULL)
        FROM located LEFT JOIN neighbourhood_map USING (id) GROUP BY id"""
    assert_same_rows(predictions.drop("predicted"), fetch_rows(awkward_dir, query))
    perturbed = predict_neighbourhoods(
        listings, replace_holdout_labels(mapping, "neighbourhood", "Leak")
    )
    assert_same_rows(perturbed.drop("declared"), predictions.drop("declared").collect())


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    history = defaultdict(set)
    future = defaultdict(set)
    recommendations = defaultdict(dict)
    query = """
        SELECT reviewer_id, listing_id, day < '2016-10-01' FROM bookings WHERE day IS NOT NULL"""
    for guest, listing, is_history in fetch_rows(data_dir, query):
        (history if is_history else future)[guest].add(listing)
    for guest, rank, listing in models.guest_recommendations(spark, data_dir).collect():
        recommendations[guest][rank] = listing

    visit_counts = Counter(
        listing for visited in history.values() for listing in visited
    )
    popularity_ranking = sorted(
        visit_counts, key=lambda listing: (-visit_counts[listing], listing)
    )
    assert set(recommendations) == {
        guest for guest, visited in history.items() if len(visited) >= 3
    }
    hits = baseline_hits = 0
    for guest, ranking in recommendations.items():
        unvisited = [
            listing for listing in popularity_ranking if listing not in history[guest]
        ]
        assert sorted(ranking) == list(range(1, 11))
        assert len(set(ranking.values()).intersection(unvisited)) == 10
        hits += not future[guest].isdisjoint(ranking.values())
        baseline_hits += not future[guest].isdisjoint(unvisited[:10])
    assert hits >= 2 * baseline_hits


def test_recommendations_count_cooccurrences_across_full_guest_history(spark):
    rng = Random(1)
    history_sizes = [70, 80, 90, *[12] * 20]
    history = {
        guest: set(rng.sample(range(120), size))
        for guest, size in enumerate(history_sizes)
    }
    # Listings 200 and 299 co-occur for two guests, each with twenty other stays in between.
    history |= {30: {200, *range(210, 230), 299}, 31: {200, *range(230, 250), 299}}
    history[32] = {200, 201, 202}
    guests_by_listing = defaultdict(set)
    for guest, listings in history.items():
        for listing in listings:
            guests_by_listing[listing].add(guest)
    scores = defaultdict(Counter)
    for a, b in permutations(guests_by_listing, 2):
        if (n_shared := len(guests_by_listing[a] & guests_by_listing[b])) > 1:
            for guest in guests_by_listing[a]:
                scores[guest][b] += ceil(
                    n_shared / len(guests_by_listing[a] | guests_by_listing[b]) * 1e9
                )
    expected = []
    for guest, listings in history.items():
        ranked = sorted(
            (-scores[guest][b], -len(guests_by_listing[b]), b)
            for b in guests_by_listing.keys() - listings
        )
        expected += [(guest, rank, b) for rank, (_, _, b) in enumerate(ranked[:10], 1)]
    assert (32, 1, 299) in expected

    stays = [
        (guest, listing, "2016-01-01")
        for guest in history
        for listing in history[guest]
    ]
    reviews = create_df(
        spark, stays + stays[::3], "reviewer_id long, listing_id long, date string"
    )
    recommendations = recommend_next_stays(
        reviews, spark.range(300), before=date(2016, 10, 1)
    )
    assert_same_rows(recommendations, expected)


def test_recommends_remaining_listings_when_guest_has_visited_most(spark):
    stays = [(1, listing, "2016-01-01") for listing in range(40)]
    stays += [(2, listing, "2016-01-01") for listing in (0, 40)]
    stays += [(3, 41, "2016-01-01"), (3, 42, "2016-10-01"), (1, 41, "2016-10-01")]
    reviews = create_df(spark, stays, "reviewer_id long, listing_id long, date string")
    recommendations = recommend_next_stays(
        reviews, spark.range(50), before=date(2016, 10, 1)
    )
    assert_same_rows(recommendations, [(1, 1, 40), (1, 2, 41)])


def test_occupancy_forecast_beats_global_mean_baseline(spark, data_dir):
    labelled = models.occupancy_forecast(spark, data_dir).dropna().toPandas()
    query = "SELECT avg(booked::INT) FROM listing_days WHERE day < '2017-01-15'"
    ((global_mean,),) = fetch_rows(data_dir, query)
    baseline_mse = ((global_mean - labelled.actual) ** 2).mean()
    assert ((labelled.forecast - labelled.actual) ** 2).mean() <= 0.7 * baseline_mse


def test_occupancy_forecast_uses_only_data_before_cutoff(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)
    forecasts = models.occupancy_forecast(spark, awkward_dir)
    query = """
        SELECT id, avg(booked::INT) FILTER (day BETWEEN '2017-01-15' AND '2017-02-11')
        FROM listing_days GROUP BY id HAVING min(day) < '2017-01-15'"""
    assert_same_rows(forecasts.drop("forecast"), fetch_rows(awkward_dir, query))
    assert all(0 <= row.forecast <= 1 for row in forecasts.collect())

    history = tables.calendar.where(F.col("date") < "2017-01-15")
    history_only_forecasts = forecast_occupancy(
        tables.listings, history, models.CALENDAR_CUTOFF
    )
    assert_same_rows(
        history_only_forecasts.drop("actual"), forecasts.drop("actual").collect()
    )


def test_segments_are_compact_with_correct_centroid_distances(spark, either_dir):
    query = r"""
        SELECT id, ln(h.price), accommodates::DOUBLE,
               coalesce(len(list_filter(list_distinct(items), lambda item: item <> '')), 0),
               coalesce(rate, 0)
        FROM homes h JOIN listings USING (id)
        WHERE h.price > 0 AND regexp_full_match(accommodates, '-?[0-9]+(\.[0-9]+)?')"""
    feature_rows = sorted(fetch_rows(either_dir, query))
    features = np.array([row[1:] for row in feature_rows], dtype=float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    actual = models.market_segments(spark, either_dir).sort("id").toPandas()
    assert list(actual.id) == [row[0] for row in feature_rows]
    assert set(actual.segment) == set(range(8))
    centroids = np.array(
        [features[actual.segment == segment].mean(axis=0) for segment in range(8)]
    )
    assert np.allclose(
        actual.distance, np.linalg.norm(features - centroids[actual.segment], axis=1)
    )
    assert (actual.distance**2).mean() <= 1.6


@pytest.mark.parametrize("n_themes", [2, 3, 4])
def test_topic_model_recovers_synthetic_themes(spark, n_themes):
    themes = {
        "Shore": "surf sand waves tide",
        "Woods": "pine moss trail owls",
        "Centre": "bars metro shops neon",
        "Farm": "goats barn hay orchard",
    }
    themes = dict(list(themes.items())[:n_themes])
    mapping = [
        (listing_id, list(themes)[listing_id % n_themes])
        for listing_id in range(100 * n_themes)
    ]
    descriptions = [
        (listing_id, f"the {themes[name]} and {themes[name]}")
        for listing_id, name in mapping
    ]
    topics = neighbourhood_topics(
        create_df(
            spark,
            [*descriptions, (400, None), (401, "!")],
            "id long, description string",
        ),
        create_df(spark, [*mapping, (401, "Silent")], "id long, neighbourhood string"),
        n_topics=12,
        n_terms=2,
    ).collect()
    for name, words in themes.items():
        neighbourhood_rows = [row for row in topics if row.neighbourhood == name]
        assert sum(row.weight for row in neighbourhood_rows) == pytest.approx(1)
        top_topic = max(neighbourhood_rows, key=lambda row: row.weight)
        assert top_topic.terms[0] in words.split() and top_topic.n_listings == 100
    assert [row.weight for row in topics if row.neighbourhood == "Silent"] == [
        1 / 12
    ] * 12


def test_neighbourhoods_with_descriptions_have_full_topic_distribution(spark, data_dir):
    topics = models.description_topics(spark, data_dir).toPandas()
    neighbourhoods = fetch_rows(
        data_dir, "SELECT DISTINCT neighbourhood FROM neighbourhood_terms"
    )
    assert len(topics) == 8 * len(neighbourhoods)
    assert np.allclose(topics.groupby("neighbourhood").weight.sum(), 1)
    assert topics.terms.map(tuple).nunique() == 8


def test_neighbourhood_can_win_total_vote_without_winning_any_cell(spark):
    # The target listing falls in two grid cells of each size. In each, three other labels outvote "Z".
    south, north = (0.0026, 0.0001), (0.0074, 0.0074)
    labelled_points = [(label, *south) for label in "AAABBBCCCZZ"] + [
        (label, *north) for label in "DDDEEEFFFZZ"
    ]
    rows = [(i, False, lat, lon) for i, (_, lat, lon) in enumerate(labelled_points)]
    schema = "id long, held_out boolean, latitude double, longitude double"
    labels = [(i, point[0]) for i, point in enumerate(labelled_points)]
    predictions = predict_neighbourhoods(
        create_df(spark, [*rows, (99, True, 0.004, 0.004)], schema),
        create_df(spark, labels, "id long, neighbourhood string"),
    )
    assert predictions.where("id = 99").first().predicted == "Z"
