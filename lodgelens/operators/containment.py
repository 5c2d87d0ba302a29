"""Point-in-polygon and point-to-edge distance joins.

Polygons have ``rings`` and ``grid.BOX`` columns; any other columns are attributes that the join
adds to the points. Points have ``latitude`` and ``longitude`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import geo
from lodgelens.functions.numbers import clamp
from lodgelens.operators import grid
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize


class PolygonIndex:
    """Grid-based spatial index of polygons, built once and reusable across point tables.

    Each polygon's edges are also bucketed into north-south strips, so a point-in-polygon test
    checks roughly ``sqrt(n)`` of its ``n`` edges.
    """

    def __init__(self, polygons: DataFrame):
        def get_strip_edges(strip: Column) -> Column:
            return F.filter(
                "_edges",
                lambda edge: strip.between(
                    _strip_index(edge["lon0"]), _strip_index(edge["lon1"])
                ),
            )

        n_strips = F.ceil(F.sqrt(F.size("_edges")) / 2)
        strip_width = F.greatest(
            (F.col("max_lon") - F.col("min_lon")) / n_strips, F.lit(1e-9)
        )
        strips = F.transform(
            F.sequence(F.lit(0), _strip_index(F.col("max_lon"))), get_strip_edges
        )
        self._boxes = _BoxIndex(
            polygons.withColumn("_edges", geo.get_polygon_edges(F.col("rings")))
            .withColumns({"_west": F.col("min_lon"), "_strip_width": strip_width})
            .withColumn("_strips", strips)
            .drop("rings", "_edges")
        )

    def join(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per point and containing polygon.

        With ``how="left"``, the result also includes rows with null polygon attributes, at least
        one for each unmatched point.
        """
        lat, lon = F.col("latitude"), F.col("longitude")
        edges = F.get("_strips", _strip_index(lon).try_cast("int"))
        joined = self._boxes.join(points, how, geo.is_point_in_polygon(edges, lat, lon))
        return joined.drop("_strips", "_west", "_strip_width")


def edges_within(points: DataFrame, polygons: DataFrame, max_km: float) -> DataFrame:
    """Return one row per point and polygon edge within ``max_km``, with their ``distance``.

    Distances come from ``geo.edge_distance_km`` and do not wrap at the antimeridian.
    """
    lat_margin = max_km / geo.KM_PER_DEGREE * (1 + 1e-9)
    max_abs_lat = F.least(
        F.greatest(F.abs("min_lat"), F.abs("max_lat")) + lat_margin, F.lit(90)
    )
    lon_margin = lat_margin / F.cos(F.radians(max_abs_lat))
    buffered_boxes = polygons.withColumns(
        {
            "_edges": geo.get_polygon_edges(F.col("rings")),
            "min_lat": F.col("min_lat") - lat_margin,
            "max_lat": F.col("max_lat") + lat_margin,
            "min_lon": F.col("min_lon") - lon_margin,
            "max_lon": F.col("max_lon") + lon_margin,
        }
    ).drop("rings")
    distance = geo.edge_distance_km(
        F.col("_edge"), F.col("latitude"), F.col("longitude")
    )
    return (
        _BoxIndex(buffered_boxes)
        .join(points)
        .withColumn("_edge", F.explode("_edges"))
        .withColumn("distance", distance)
        .where(F.col("distance") <= max_km)
        .drop("_edges", "_edge")
    )


class _BoxIndex:
    """Spatial index that stores each row once per grid cell intersecting its ``grid.BOX``."""

    def __init__(self, boxes: DataFrame):
        limits = {name: 90.0 if name.endswith("lat") else 180.0 for name in grid.BOX}
        clamped_boxes = boxes.withColumns(
            {name: clamp(F.col(name), -limit, limit) for name, limit in limits.items()}
        )
        self._cells = materialize(
            grid.box_cells(grid.with_level(clamped_boxes, cells_across=1))
        )
        self._levels = grid.levels_in_use(self._cells)

    def join(
        self, points: DataFrame, how: str = "inner", predicate: Column | None = None
    ) -> DataFrame:
        in_box = F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
        in_box &= F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
        condition = in_box if predicate is None else in_box & predicate
        indexed_points = grid.point_cells(points, self._levels)
        joined = lookup_join(indexed_points, self._cells, grid.CELL, how, condition)
        return joined.drop(*grid.CELL, *grid.BOX)


def _strip_index(lon: Column) -> Column:
    return F.floor((lon - F.col("_west")) / F.col("_strip_width"))
