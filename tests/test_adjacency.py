"""Tests for region adjacency against hand-computed results and rasterized area estimates."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from lodgelens.functions.geo import KM_PER_DEGREE
from lodgelens.operators.adjacency import touching_regions
from lodgelens.operators.overlay import shared_area
from lodgelens.plans.neighbourhoods import neighbourhood_adjacency
from lodgelens.sources.tables import ParquetTables
from tests.comparison import create_df

POLYGON_SCHEMA = (
    "name string, rings array<array<array<double>>>, "
    "min_lat double, max_lat double, min_lon double, max_lon double"
)


def make_square(west, south, side):
    corners = (0, 0), (1, 0), (1, 1), (0, 1)
    return [[float(west + x * side), float(south + y * side)] for x, y in corners]


def polygon(name, *rings):
    lons, lats = zip(*(vertex for ring in rings for vertex in ring))
    return name, list(rings), min(lats), max(lats), min(lons), max(lons)


def area_km2(width, south, north):
    height = math.degrees(math.sin(math.radians(north)) - math.sin(math.radians(south)))
    return width * height * KM_PER_DEGREE**2


def test_borders_corners_holes_and_overlaps(spark_in_slices):
    polygons = [
        polygon(
            "ring", make_square(0, 0, 8), make_square(1, 1, 1), make_square(4, 4, 2)
        ),
        polygon("enclave", make_square(1, 1, 1)[::-1]),
        polygon("island", make_square(4.5, 4.5, 1)),
        polygon("corner", make_square(8, 8, 1)),
        polygon("speck", make_square(7, 1, 0.001)),
        polygon("line", [[3.0, 1.0], [3.0, 2.0], [3.0, 3.0]]),
        polygon("near miss", make_square(8.00002, 0, 1)),
        polygon("twice", make_square(20, 60, 2)),
        polygon("twice", make_square(21, 60, 2)),
        polygon("across", make_square(21, 61, 4)),
        polygon("east", make_square(179, 0, 1)),
        polygon("west", make_square(-180, 0, 1)),
    ]
    actual = touching_regions(
        create_df(spark_in_slices, polygons, POLYGON_SCHEMA), ["name"]
    ).collect()
    expected = {
        ("enclave", "ring"): 0,
        ("corner", "ring"): 0,
        ("line", "ring"): 0,
        ("ring", "speck"): area_km2(0.001, 1, 1.001),
        ("across", "twice"): area_km2(2, 61, 62),
    }
    assert len(actual) == len(expected)
    assert {(a, b): area for a, b, area in actual} == pytest.approx(expected)


def test_no_polygons(spark):
    assert touching_regions(create_df(spark, [], POLYGON_SCHEMA), ["name"]).isEmpty()


@pytest.mark.parametrize("n_vertices", [3, 7, 50])
def test_shared_area_of_self_intersecting_rings_matches_raster_estimate(n_vertices):
    rng = np.random.default_rng(n_vertices)
    regions = [
        [[rng.random((n_vertices, 2)) + [10, 50]] for _ in range(2)] for _ in range(2)
    ]
    offsets = (np.arange(500) + 0.5) / 500
    lon = 10 + offsets[None, :]
    lat = 50 + offsets[:, None]

    def rasterize(ring):
        inside = np.zeros((500, 500), bool)
        for (x0, y0), (x1, y1) in zip(ring, np.roll(ring, -1, axis=0)):
            inside ^= ((x0 < lon) != (x1 < lon)) & (
                y0 + (lon - x0) * (y1 - y0) / (x1 - x0) < lat
            )
        return inside

    mask_a, mask_b = (
        rasterize(poly1[0]) | rasterize(poly2[0]) for poly1, poly2 in regions
    )
    raster_area = ((mask_a & mask_b) * np.cos(np.radians(lat))).mean()
    assert raster_area > 0 and shared_area(*regions) == pytest.approx(
        raster_area, rel=0.005
    )


def test_grid_index_finds_all_adjacent_pairs(spark_at_scale, either_dir):
    regions = defaultdict(list)
    for row in (
        ParquetTables(spark_at_scale, either_dir)
        .polygons.dropna(subset="neighbourhood")
        .collect()
    ):
        regions[row.city, row.neighbourhood].append(
            [np.array(ring) for ring in row.rings]
        )
    pairs = combinations(sorted(regions), 2)
    areas = {a + b: shared_area(regions[a], regions[b]) for a, b in pairs}
    expected = {
        pair: area * KM_PER_DEGREE**2
        for pair, area in areas.items()
        if area is not None
    }
    actual = neighbourhood_adjacency(spark_at_scale, either_dir).collect()
    assert expected and len(actual) == len(expected)
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected, abs=1e-8)
