"""Spherical distances and planar polygon geometry.

Polygons are GeoJSON rings: open or closed arrays of ``[longitude, latitude]`` vertices. Edges are
straight lines in longitude/latitude space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.functions.numbers import clamp

# Spherical Earth model used for all distances: radius and arc length per degree.
EARTH_RADIUS_KM = 6372.8
KM_PER_DEGREE = 111.226

# Below this magnitude, floating-point error may flip the sign of a cross product.
_CROSS_PRODUCT_TOLERANCE = 1e-10
_DEGREES_DECIMAL_TYPE = "decimal(17,14)"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = F.sqrt(
        sin_half_dlat**2
        + sin_half_dlon**2 * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    )
    # Rounding can push half_chord above 1 for antipodes. ``least`` skips nulls, hence the guard.
    has_coordinates = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(
        has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
    )


def to_unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to an (x, y, z) unit vector, avoiding antimeridian and pole edge cases."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def km_to_chord_length(km: Column) -> Column:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * F.sin(F.least(km / EARTH_RADIUS_KM, F.pi()) / 2)


def z_order(lat: Column, lon: Column) -> Column:
    """Return the Z-order (Morton) index of a point, which clusters nearby points together."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between bits, ready for interleaving.
        return F.conv(F.bin(F.floor(fraction * (2**31 - 1))), 4, 10).cast("long")

    return spread_bits((lat + 90) / 360) * 2 + spread_bits((lon + 180) / 360)


def get_polygon_edges(rings: Column) -> Column:
    """Return the edges of all rings as ``(lon0, lat0, lon1, lat1)``, oriented west to east."""

    def build_edge(start: Column, end: Column) -> Column:
        west = F.least(start, end)
        east = F.greatest(start, end)
        return F.struct(
            west[0].alias("lon0"),
            west[1].alias("lat0"),
            east[0].alias("lon1"),
            east[1].alias("lat1"),
        )

    return F.flatten(
        F.transform(
            rings, lambda ring: F.zip_with(ring, _rotate_ring(ring), build_edge)
        )
    )


def is_point_in_polygon(edges: Column, lat: Column, lon: Column) -> Column:
    """Test containment by ray casting against the edges from ``get_polygon_edges``.

    A point is inside if an odd number of edges pass strictly south of it. Each edge spans the
    longitudes ``(west, east]``, so a point on a shared boundary belongs to exactly one polygon.
    """

    def crosses_ray(edge: Column) -> Column:
        coords = [lon, lat, edge["lon0"], edge["lat0"], edge["lon1"], edge["lat1"]]
        orientation = _cross_product(*coords)
        exact_orientation = _cross_product(
            *(coord.try_cast(_DEGREES_DECIMAL_TYPE) for coord in coords)
        )
        exact_is_north = F.when(
            F.abs(orientation) < _CROSS_PRODUCT_TOLERANCE, exact_orientation > 0
        )
        return (
            (edge["lon0"] < lon)
            & (lon <= edge["lon1"])
            & F.coalesce(exact_is_north, orientation > 0)
        )

    return F.aggregate(
        edges, F.lit(False), lambda inside, edge: inside != crosses_ray(edge)
    )


def point_in_polygon(lat: Column, lon: Column, rings: Column) -> Column:
    """Test containment with the even-odd rule, excluding holes and ignoring winding order."""
    return is_point_in_polygon(get_polygon_edges(rings), lat, lon)


def polygon_area_km2(rings: Column, middle_lat: Column) -> Column:
    """Return the area excluding holes, using an equirectangular projection at ``middle_lat``."""

    def compute_signed_area(ring: Column, ring_index: Column) -> Column:
        origin = ring[0]
        cross_products = F.zip_with(
            ring,
            _rotate_ring(ring),
            lambda a, b: _cross_product(a[0], a[1], origin[0], origin[1], b[0], b[1]),
        )
        return F.abs(_array_sum(cross_products)) * F.when(
            ring_index == 0, 0.5
        ).otherwise(-0.5)

    scale = KM_PER_DEGREE**2 * F.cos(F.radians(middle_lat))
    return _array_sum(F.transform(rings, compute_signed_area)) * scale


def edge_distance_km(edge: Column, lat: Column, lon: Column) -> Column:
    """Return the point-to-segment distance, using an equirectangular projection at ``lat``."""
    lon_scale = F.cos(F.radians(lat))
    x = (lon - edge["lon0"]) * lon_scale
    y = lat - edge["lat0"]
    dx = (edge["lon1"] - edge["lon0"]) * lon_scale
    dy = edge["lat1"] - edge["lat0"]
    # For a zero-length edge the division is null, which ``clamp`` maps to 0 (the start vertex).
    fraction = clamp(F.try_divide(x * dx + y * dy, dx**2 + dy**2), 0, 1)
    return F.sqrt((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2) * KM_PER_DEGREE


def _cross_product(
    x: Column, y: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Return the 2D cross product, positive if ``(x, y)`` is left of ``(x0, y0) -> (x1, y1)``."""
    return (y - y0) * (x1 - x0) - (x - x0) * (y1 - y0)


def _rotate_ring(ring: Column) -> Column:
    return F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
