"""A multi-resolution global grid that turns spatial predicates into equi-joins.

At level ``n``, grid rows are ``4**n`` degrees high. Rows have fewer columns towards the poles, so
cells stay roughly square, and columns wrap at the antimeridian. Each bounding box is assigned a
level based on its size, so it covers only a few cells at any scale. A point belongs to one cell per
level, so it matches each box at most once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX = ("min_lat", "max_lat", "min_lon", "max_lon")
LEVEL = "_level"
CELL = (LEVEL, "_grid_row", "_grid_column")

# Cells at the finest level are about two millimetres high.
_FINEST_LEVEL = -13


def with_level(boxes: DataFrame, cells_across: float) -> DataFrame:
    """Add the finest level at which each ``BOX`` is no more than ``cells_across`` cells wide."""
    min_abs_lat = F.greatest("min_lat", -F.col("max_lat"), F.lit(0.0))
    height = F.col("max_lat") - F.col("min_lat")
    width = (F.col("max_lon") - F.col("min_lon")) * _approx_cos_latitude(min_abs_lat)
    cell_size = F.greatest(
        F.greatest(height, width) / cells_across, F.lit(4.0**_FINEST_LEVEL)
    )
    return boxes.withColumn(LEVEL, F.ceil(F.log(4.0, cell_size)).cast("int"))


def levels_in_use(boxes: DataFrame) -> list[int]:
    """Return the sorted distinct grid levels of the boxes. There are fewer than twenty."""
    return sorted(boxes.agg(F.collect_set(LEVEL)).first()[0])


def box_cells(boxes: DataFrame) -> DataFrame:
    """Return one row per box and intersecting ``CELL``. Longitudes may extend beyond ±180."""
    row_indices = F.sequence(_row_index(F.col("min_lat")), _row_index(F.col("max_lat")))
    first_column = _unwrapped_column(F.col("min_lon"))
    last_column = F.least(
        _unwrapped_column(F.col("max_lon")), first_column + F.col("_columns") - 1
    )
    return _wrap_columns(
        _with_cell_size(boxes)
        .withColumn("_grid_row", F.explode(row_indices))
        .withColumn("_columns", _columns_in_row())
        .withColumn("_grid_column", F.explode(F.sequence(first_column, last_column)))
    )


def point_cells(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return one row per point and level, with the ``CELL`` of its ``latitude`` and ``longitude``."""
    return _wrap_columns(
        _with_cell_size(points.withColumn(LEVEL, F.explode(F.lit(list(levels) or [0]))))
        .withColumn("_grid_row", _row_index(F.col("latitude")))
        .withColumn("_columns", _columns_in_row())
        .withColumn("_grid_column", _unwrapped_column(F.col("longitude")))
    )


def _approx_cos_latitude(lat: Column) -> Column:
    """Approximate the cosine of a latitude with arithmetic that is deterministic across machines."""
    return 1 - lat * lat / 8100


def _with_cell_size(df: DataFrame) -> DataFrame:
    return df.withColumn("_cell_size", F.pow(4.0, LEVEL))


def _row_index(lat: Column) -> Column:
    return F.floor(lat / F.col("_cell_size"))


def _columns_in_row() -> Column:
    row = F.col("_grid_row")
    cell_size = F.col("_cell_size")
    min_abs_lat = F.greatest(row, -row - 1) * cell_size
    return F.greatest(
        F.floor(360 / cell_size * _approx_cos_latitude(min_abs_lat)), F.lit(1)
    )


def _unwrapped_column(lon: Column) -> Column:
    return F.floor((lon + 180) / 360 * F.col("_columns"))


def _wrap_columns(cells: DataFrame) -> DataFrame:
    wrapped = cells.withColumn("_grid_column", F.pmod("_grid_column", "_columns"))
    return wrapped.drop("_cell_size", "_columns")
