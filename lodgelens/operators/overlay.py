"""Intersection test and intersection area for two regions, for use on executors.

Uses slab decomposition: between consecutive longitudes where an edge ends or crosses another, edges
keep their south-to-north order, so the intersection within each slab is a set of trapezoids.
"""

import sys
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About ten centimetres, which is how far rounding to six decimals moves a vertex off a border.
TOUCH_TOLERANCE_DEGREES = 1e-6

# Edges are compared in north-south strips of this many vertices to keep the arrays small.
_STRIP_VERTICES = 128

# Two-point Gaussian quadrature nodes, as fractions of the slab width.
_GAUSS_POINTS = (0.5 - 0.5 / 3**0.5, 0.5 + 0.5 / 3**0.5)

# A list of polygons. Each is a list of rings, and each ring is an array of (lon, lat) vertices.
Region = list[list[np.ndarray]]


def shared_area(first: Region, second: Region) -> float | None:
    """Return the intersection area in square degrees of latitude, or None for disjoint regions."""
    rings = [
        (idx, ring) for idx, polygon in enumerate(first + second) for ring in polygon
    ]
    polygon_ids = np.concatenate([np.full(len(ring), idx) for idx, ring in rings])
    vertices = [ring[:, 0] + 1j * ring[:, 1] for _, ring in rings]
    # Complex numbers sort by real part first, which orders each edge's endpoints west to east.
    edges = np.sort(
        np.concatenate([np.c_[ring, np.roll(ring, -1)] for ring in vertices])
    )
    region_edges = edges[polygon_ids < len(first)], edges[polygon_ids >= len(first)]

    def get_overlap_range(axis) -> tuple[float, float]:
        low = max(axis(e).min() for e in region_edges)
        high = min(axis(e).max() for e in region_edges)
        return low - TOUCH_TOLERANCE_DEGREES, high + TOUCH_TOLERANCE_DEGREES

    (west, east), lat_bounds = get_overlap_range(np.real), get_overlap_range(np.imag)
    lons = np.unique(np.clip(np.append(edges.real, [west, east]), west, east))
    edges_intersect, area = False, 0.0
    for strip in pairwise([*lons[:-1:_STRIP_VERTICES], east]):
        in_strip = _edges_near_range(edges.real, *strip)
        in_bounds = in_strip & _edges_near_range(edges.imag, *lat_bounds)
        intersects, crossings = _find_edge_intersections(
            edges[in_bounds], polygon_ids[in_bounds] < len(first)
        )
        slab_bounds = np.unique(
            np.clip(np.append(edges[in_strip].real, crossings), *strip)
        )
        edges_intersect |= intersects
        area += _slab_area(
            edges[in_strip], polygon_ids[in_strip], len(first), slab_bounds
        )

    def is_in_other_region(point: complex, polygon_id: int) -> bool:
        is_other = (polygon_ids < len(first)) != (polygon_id < len(first))
        spans_lon = (
            is_other
            & (edges[:, 0].real < point.real)
            & (point.real <= edges[:, 1].real)
        )
        is_south = _latitude_at(edges[spans_lon], point.real) < point.imag
        return (np.bincount(polygon_ids[spans_lon][is_south]) % 2).any()

    # If no edges intersect, each ring is entirely inside or entirely outside the other region.
    contained = (
        is_in_other_region(ring[0], idx) for (idx, _), ring in zip(rings, vertices)
    )
    return float(area) if edges_intersect or any(contained) else None


def _edges_near_range(
    endpoints: np.ndarray, low: float | np.ndarray, high: float | np.ndarray
) -> np.ndarray:
    """Return a mask of edges whose extent along one axis overlaps the range, within tolerance."""
    edge_min = np.minimum(*endpoints.T)
    edge_max = np.maximum(*endpoints.T)
    return (edge_min <= high + TOUCH_TOLERANCE_DEGREES) & (
        edge_max >= low - TOUCH_TOLERANCE_DEGREES
    )


def _latitude_at(edges: np.ndarray, lon: float | np.ndarray) -> np.ndarray:
    start = edges[:, 0]
    delta = edges[:, 1] - edges[:, 0]
    return start.imag + (lon - start.real) / delta.real * delta.imag


def _find_edge_intersections(
    edges: np.ndarray, is_first: np.ndarray
) -> tuple[bool, np.ndarray]:
    """Return whether edges of different regions intersect, and the longitudes of all crossings."""
    lons, lats = edges.real, np.sort(edges.imag)
    boxes_overlap = _edges_near_range(
        lons, lons[:, :1], lons[:, 1:]
    ) & _edges_near_range(lats, lats[:, :1], lats[:, 1:])
    i, j = np.nonzero(boxes_overlap)

    def locate_endpoints(
        edge: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``other`` endpoint's orientation (left > 0) and distance to ``edge``."""
        offsets = other - edge[:, :1]
        delta = np.diff(edge)
        rotated = offsets * delta.conj()
        projection = np.clip(rotated.real / np.maximum(abs(delta) ** 2, 1e-300), 0, 1)
        return rotated.imag, abs(offsets - projection * delta)

    (orientation, distances), (other_orientation, _) = locate_endpoints(
        edges[i], edges[j]
    ), locate_endpoints(edges[j], edges[i])
    crosses = (orientation.prod(axis=1) < 0) & (other_orientation.prod(axis=1) < 0)
    intersects = crosses | (distances <= TOUCH_TOLERANCE_DEGREES).any(axis=1)
    (west_offset, east_offset), (west, east) = (
        orientation[crosses].T,
        lons[j[crosses]].T,
    )
    crossings = west + (east - west) * west_offset / (west_offset - east_offset)
    return bool((intersects & (is_first[i] != is_first[j])).any()), crossings


def _slab_area(
    edges: np.ndarray, polygon_ids: np.ndarray, n_first: int, bounds: np.ndarray
) -> float:
    """Return the intersection area of the two regions in the slabs delimited by ``bounds``."""
    edge_ids, slab_ids = np.nonzero(
        (edges[:, :1].real <= bounds[:-1]) & (edges[:, 1:].real >= bounds[1:])
    )
    widths = np.diff(bounds)[slab_ids]
    edge_polygons = polygon_ids[edge_ids]
    area = 0.0
    for fraction in _GAUSS_POINTS:
        lats = _latitude_at(edges[edge_ids], bounds[slab_ids] + fraction * widths)
        # Even-odd rule: going north, a polygon's edges alternate between entry and exit.
        signs = np.ones(len(lats), int)
        signs[np.lexsort((lats, edge_polygons, slab_ids))[1::2]] = -1
        order = np.lexsort((lats, slab_ids))
        in_first = np.cumsum((signs * (edge_polygons < n_first))[order]) > 0
        in_second = np.cumsum((signs * (edge_polygons >= n_first))[order]) > 0
        heights = np.degrees(np.diff(np.sin(np.radians(np.clip(lats[order], -90, 90)))))
        area += (heights * widths[order][:-1])[(in_first & in_second)[:-1]].sum()
    return area / len(_GAUSS_POINTS)
