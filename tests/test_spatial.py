"""Compare spatial operators with brute-force results across distance scales and world regions."""

import math
from collections import Counter
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives import recommender
from lodgelens.analyses.competition import compute_comparable_price_gap
from lodgelens.functions.geo import point_in_polygon
from lodgelens.operators.best_nearby import BestNearby
from lodgelens.operators.containment import PolygonIndex
from lodgelens.operators.density import density_clusters
from lodgelens.operators.proximity import (
    CENTRE,
    Bundling,
    nearest_neighbours,
    radius_join,
)
from lodgelens.operators.radius_histogram import radius_histogram
from lodgelens.sources.tables import ParquetTables
from tests import brute_force
from tests.brute_force import distance_km
from tests.comparison import assert_same_rows, create_df

PLACES = [(0, 0), (60, 180), (-89.99, 10), (90, 0), (45, -70)]
DEGREES_PER_METRE = 1 / 111_226


def generate_points(
    seed: int, n: int, spreads: list[float]
) -> dict[int, tuple[float, float]]:
    rng = Random(seed)

    def random_position() -> tuple[float, float]:
        (lat, lon), spread = rng.choice(PLACES), rng.choice(spreads)
        lat = min(max(lat + rng.uniform(-spread, spread), -90.0), 90.0)
        lon += rng.uniform(-spread, spread) / max(math.cos(math.radians(lat)), 1e-4)
        return lat, (lon + 180) % 360 - 180

    return {point_id: random_position() for point_id in range(n)}


def points_to_df(spark, points: dict):
    rows = [(point_id, *position) for point_id, position in points.items()]
    return create_df(
        spark, [*rows, (-1, None, 0.0)], "id long, latitude double, longitude double"
    )


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_plan(request):
    return request.getfixturevalue(request.param)


def test_radius_join_finds_each_pair_once(either_plan):
    points = generate_points(1, 300, [0, 1e-5, 0.01, 1, 40])
    radii = [-1, 0, 0.001, 0.7, 15, 900, 9000, 30_000]
    circles = [(n, *points[n], float(radii[n % len(radii)])) for n in range(160)]
    schema = "n int, centre_lat double, centre_lon double, radius_km double"
    pairs = radius_join(
        create_df(either_plan, circles, schema), points_to_df(either_plan, points)
    )
    expected = [
        (n, point_id)
        for n, lat, lon, radius in circles
        for point_id, position in points.items()
        if distance_km((lat, lon), position) <= radius
    ]
    assert_same_rows(pairs.select("n", "id"), expected)


def test_nearest_neighbours_with_highly_skewed_density(spark_in_slices):
    points = generate_points(2, 500, [0, 1e-6, 1e-3, 0.1, 5])
    expected = []
    for point_id, position in points.items():
        distances = [
            (round(distance_km(position, points[n]), 9), n)
            for n in points
            if n != point_id
        ]
        nearest = sorted(neighbour for neighbour in distances if neighbour[0] <= 50)[:3]
        expected += [
            (point_id, rank, neighbour)
            for rank, (_, neighbour) in enumerate(nearest, 1)
        ]
    actual = nearest_neighbours(points_to_df(spark_in_slices, points), [], 3, 50)
    assert_same_rows(actual.drop("distance"), expected)


def test_density_clusters(spark):
    points = generate_points(3, 900, [0.0004, 0.002, 0.004, 0.01])
    expected = brute_force.density_clusters(points, 0.15, 5)
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(density_clusters(points_to_df(spark, points), 0.15, 5), expected)


def test_clusters_near_distance_threshold_merge_only_within_radius(spark):
    rng, positions = Random(4), []
    for pair in range(24):
        bearing = rng.uniform(0, math.tau)
        gap = 159.99 if pair % 2 else 160.01
        for offset in (0, gap):
            for step in range(24):
                angle = bearing + step * math.tau / 24
                north = offset * math.sin(bearing) + 5 * math.sin(angle)
                east = offset * math.cos(bearing) + 5 * math.cos(angle)
                positions.append(
                    (
                        0.0003 + north * DEGREES_PER_METRE,
                        pair + 0.0003 + east * DEGREES_PER_METRE,
                    )
                )
    points = dict(enumerate(positions))
    expected = brute_force.density_clusters(points, 0.15, 5)
    assert len({cluster for _, _, cluster in expected}) == 36
    assert_same_rows(density_clusters(points_to_df(spark, points), 0.15, 5), expected)


def test_large_dense_cluster_avoids_all_pairs_comparison(spark):
    # A naive self-join would produce 10 billion pairs.
    dense_points = spark.range(100_000).selectExpr(
        "id", "id % 316 * 1e-6 AS latitude", "id div 316 * 1e-6 AS longitude"
    )
    clusters = (
        density_clusters(dense_points, 0.15, 5).groupBy("kind", "cluster").count()
    )
    assert_same_rows(clusters, [("core", 0, 100_000)])
    assert nearest_neighbours(dense_points, [], 2, 10).count() == 200_000

    listings = dense_points.withColumns(
        {"room_type": F.lit("Flat"), "price": 100 + F.col("id") % 3}
    )
    gaps = (
        compute_comparable_price_gap(listings)
        .groupBy("n_comparables", "median_price")
        .count()
    )
    assert_same_rows(gaps, [(99_999, 101.0, 100_000)])


def test_radius_histogram_matches_brute_force_in_dense_areas(spark):
    points = generate_points(7, 700, [0.001, 0.004, 0.008])
    rows = [
        (point_id, *points[point_id], point_id % 2, 1 + point_id % 3)
        for point_id in points
    ]
    df = create_df(
        spark, rows, "id long, latitude double, longitude double, value int, n int"
    )
    centres = df.select("id", "latitude", "longitude").toDF("centre", *CENTRE)
    expected = Counter()
    for centre, (_, lat, lon, value, n) in product(points, rows):
        if distance_km(points[centre], (lat, lon)) <= 0.7:
            expected[centre, value] += n
    histograms = radius_histogram(centres, df, [], "value", 0.7, crowded_above=15)
    assert_same_rows(histograms, [(*key, n) for key, n in expected.items()])


def test_multi_pass_nearby_search_matches_brute_force(either_plan):
    points = generate_points(5, 700, [0, 0.01])
    rng = Random(5)
    values = {point_id: rng.choice([None, *range(12)]) for point_id in points}
    rows = [(point_id, *points[point_id], values[point_id]) for point_id in points]
    candidates = create_df(
        either_plan, rows, "id long, latitude double, longitude double, worth int"
    )
    searches = [(n, 1 + n % 9, *points[n], n % 3) for n in range(60)]
    schema = (
        "search int, depth int, centre_lat double, centre_lon double, radius_km int"
    )

    score = (F.col("worth") + F.col("search")) % 12
    actual = BestNearby(candidates, [], crowded_above=16).find(
        create_df(either_plan, searches, schema),
        F.col("id") % 5 > 0,
        score,
        at_most=score,
    )
    expected = []
    for search_id, top_n, lat, lon, radius in searches:
        nearby = [
            n for n in points if n % 5 and distance_km((lat, lon), points[n]) <= radius
        ]
        ranked = sorted(
            (1 if values[n] is None else -((values[n] + search_id) % 12), n)
            for n in nearby
        )
        expected += [
            (search_id, rank, n) for rank, (_, n) in enumerate(ranked[:top_n], 1)
        ]
    assert_same_rows(actual.select("search", "place", "id"), expected)


@pytest.mark.parametrize(
    "likeness", [recommender.AMENITY_OVERLAP, recommender.DESCRIPTION_SIMILARITY]
)
def test_candidate_batching_does_not_change_recommendations(
    spark, data_dir, likeness, monkeypatch
):
    tables = ParquetTables(spark, data_dir)

    def collect_recommendations():
        model = recommender.Recommender(
            tables.listings, tables.calendar, likeness=likeness
        )
        return model.answer(tables.requests).collect()

    expected = collect_recommendations()
    monkeypatch.setattr(
        recommender, "BestNearby", partial(BestNearby, crowded_above=16)
    )
    assert_same_rows(collect_recommendations(), expected)


def test_candidate_batching_avoids_quadratic_comparisons_in_dense_areas(spark):
    def count_comparisons(n: int) -> int:
        comparisons = spark.sparkContext.accumulator(0)

        @F.arrow_udf("boolean")
        def track_comparisons(matches):
            comparisons.add(len(matches))
            return matches

        points = spark.range(n).selectExpr(
            "id", "id * 1e-9 AS latitude", "1d AS longitude"
        )
        centres = points.toDF("bar", *CENTRE).withColumn("radius_km", F.lit(1))
        condition = track_comparisons(F.col("id") <= F.col("bar") % 3)
        bundling = Bundling(["id"], {"id": F.min("id")})
        assert radius_join(centres, points, [], condition, bundling).count() == 2 * n
        return comparisons.value

    assert count_comparisons(1800) < 3 * count_comparisons(900) < 900**2 / 2


def test_polygon_index_matches_brute_force(either_plan):
    rng, shapes = Random(6), []
    for shape_id in range(40):
        (lat, lon), size = rng.choice(PLACES), rng.choice([0.001, 0.05, 3, 200])
        vertices = range(rng.choice([3, 8, 120]))
        ring = [
            [coord + rng.uniform(-size, size) for coord in (lon, lat)] for _ in vertices
        ]
        lons, lats = zip(*ring)
        shapes.append((shape_id, [ring], min(lats), max(lats), min(lons), max(lons)))
    bbox = "min_lat double, max_lat double, min_lon double, max_lon double"
    polygons = create_df(
        either_plan, shapes, f"shape int, rings array<array<array<double>>>, {bbox}"
    )
    points = points_to_df(either_plan, generate_points(6, 300, [0.001, 0.05, 3]))

    is_inside = point_in_polygon(F.col("latitude"), F.col("longitude"), F.col("rings"))
    expected = (
        points.crossJoin(polygons).where(is_inside).select("id", "shape").collect()
    )
    assert len(expected) > 300
    assert_same_rows(
        PolygonIndex(polygons).join(points).select("id", "shape"), expected
    )
