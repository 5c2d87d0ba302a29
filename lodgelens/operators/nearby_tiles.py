"""Shortlists of the best points around each centre, without a row for every pair.

Centres and points meet in coarse grid cells, so each is shuffled about once, whatever the radii.
A crowded cell is cut into tiles of bounded size, each a band of its centres by a band of its
points. A tile's pairs are rated in NumPy, and only each centre's best leave it. Functions that run
in tasks are nested so that they travel by value.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.functions import geo
from lodgelens.functions.geo import EARTH_RADIUS_KM
from lodgelens.operators import grid
from lodgelens.operators.proximity import CENTRE, CHORD_MARGIN, POSITION, bounding_boxes
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import fits_broadcast

# Takes a centre's row number, a slice of the points, and which of those are near it. Returns the
# numbers of the points that qualify and their scores, which are not negative, except ``NO_SCORE``.
ScoreFunction = Callable[[int, slice, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Prepares the rating for a task's table of centres and its table of points, without their keys.
ScorerFactory = Callable[[pa.Table, pa.Table], ScoreFunction]

NO_SCORE = -1

# Cells are some 28 kilometres high, or more for a circle that would be over eight cells across.
_FINEST_LEVEL = -1
_CELLS_ACROSS = 8

_MAX_BAND_SIZE = 2**15

# Most tiles are tiny, so many are pooled into one call of Python.
_ROWS_PER_BUCKET = 2**14
_BUCKETS_PER_TASK = 4

_MARGIN_DEGREES = 1e-8

# Far more than the rounding error of a product of two unit vectors.
_MARGIN_COSINE = 1e-14


def top_candidates_per_tile(
    searches: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    rater: ScorerFactory,
    details: Sequence[str],
    crowded_above: int,
) -> DataFrame:
    """search, depth, id, score, distance and ``details`` of each search's best points per tile.

    They include its ``depth`` best overall, by score to twelve decimals and then by id.
    """
    of_search = ["search", "depth", "radius_km", *CENTRE]
    of_point = ["id", *POSITION, *details]

    def located(rows: pa.Table, position: Sequence[str]) -> tuple[np.ndarray, ...]:
        lat, lon = (rows[name].to_numpy().astype(float) for name in position)
        phi, lam = np.radians(lat), np.radians(lon)
        vectors = np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)
        return lat, lon, np.array(vectors)

    def shortlist(asked: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by([("_tile", "ascending"), ("latitude", "ascending")])
        tiles = offered["_tile"].to_numpy()
        ids = offered["id"].to_numpy()
        own_tiles = asked["_tile"].to_numpy()
        depths = asked["depth"].to_numpy()
        starts = tiles.searchsorted(own_tiles)
        ends = tiles.searchsorted(own_tiles, "right")
        lat, lon, vectors = located(offered, POSITION)
        own_lat, own_lon, centres = located(asked, CENTRE)
        angles = np.minimum(
            asked["radius_km"].to_numpy().astype(float) / EARTH_RADIUS_KM, np.pi
        )
        strips = own_lat[:, None] + np.outer(
            np.degrees(angles) + _MARGIN_DEGREES, [-1, 1]
        )
        chords = 2 * np.sin(angles / 2)
        surely_in = np.maximum(chords - CHORD_MARGIN, 0) ** 2
        maybe_in = (chords + CHORD_MARGIN) ** 2
        outer = 1 - maybe_in / 2 - _MARGIN_COSINE
        inner = 1 - surely_in / 2 + _MARGIN_COSINE

        def leading(kept: np.ndarray, merits: np.ndarray, depth: int) -> np.ndarray:
            bar = np.partition(merits, -depth)[-depth]
            above = (merits > bar).nonzero()[0]
            tied = (merits == bar).nonzero()[0]
            if len(tied) > (room := depth - len(above)):
                tied = tied[ids[kept[tied]].argpartition(room)[:room]]
            return np.concatenate([above, tied])

        def with_rim(row: int, kept: np.ndarray, merits: np.ndarray) -> np.ndarray:
            # Points on the rim displace no other, and are left to the exact distance.
            gaps = np.square(vectors[:, kept] - centres[:, row, None]).sum(axis=0)
            at_centre = (lat[kept] == own_lat[row]) & (lon[kept] == own_lon[row])
            chosen = (gaps >= surely_in[row]) & ~at_centre
            chosen[leading(kept, np.where(chosen, -np.inf, merits), depths[row])] = True
            return chosen & (gaps <= maybe_in[row])

        served = np.flatnonzero(ends > starts).tolist()
        rate = rater(asked, offered) if served else None
        n_found = np.zeros(len(asked), int)
        found = [np.zeros(0, int)]
        found_scores = [np.zeros(0)]
        for row in served:
            low, high = starts[row] + lat[starts[row] : ends[row]].searchsorted(
                strips[row]
            )
            cosines = centres[:, row] @ vectors[:, low:high]
            kept, scores = rate(row, slice(low, high), cosines >= outer[row])
            if len(kept) > (depth := depths[row]):
                merits = np.floor(scores * 1e12 + 0.5)
                chosen = leading(kept, merits, depth)
                if cosines[kept[chosen] - low].min() <= inner[row]:
                    chosen = with_rim(row, kept, merits)
                kept, scores = kept[chosen], scores[chosen]
            n_found[row] = len(kept)
            found.append(kept)
            found_scores.append(scores)

        left = asked.select(of_search).take(np.repeat(np.arange(len(asked)), n_found))
        right = offered.select(of_point).take(np.concatenate(found))
        columns = [*left.columns, *right.columns, np.concatenate(found_scores)]
        return pa.table(columns, [*of_search, *of_point, "score"])

    schema = StructType()
    for field in (*searches.select(of_search).schema, *points.select(of_point).schema):
        schema.add(field.name, field.dataType)
    wanted = searches.where(F.col("depth") > 0)
    spent = [key for key in keys if key not in details]
    asked, offered = _in_tiles(wanted, points, keys, spent, crowded_above)
    pools = asked.groupBy("_pool").cogroup(offered.groupBy("_pool"))
    return (
        pools.applyInArrow(shortlist, schema.add("score", "double"))
        .withColumn("distance", geo.haversine_km(*map(F.col, CENTRE + POSITION)))
        .where(F.col("distance") <= F.col("radius_km"))
        .withColumn("score", F.when(F.col("score") != NO_SCORE, F.col("score")))
        .select("search", "depth", "id", "score", "distance", *details)
    )


def _in_tiles(
    centres: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    spent: Sequence[str],
    crowded_above: int,
) -> tuple[DataFrame, DataFrame]:
    """Both sides by ``_tile`` and ``_pool``. A centre shares one tile with a point in its reach.

    The ``spent`` keys are needed only to choose the tile, and are not shuffled.
    """
    circles = grid.with_level(bounding_boxes(centres), _CELLS_ACROSS)
    circles = circles.withColumn(
        grid.LEVEL, F.greatest(grid.LEVEL, F.lit(_FINEST_LEVEL))
    )

    def in_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        cell = [*keys, *grid.CELL]
        return rows.dropna(subset=cell).select(
            *columns, F.xxhash64(*cell).alias("_cell")
        )

    def loads(rows: DataFrame, side: str) -> DataFrame:
        n_bands = (
            F.ceil(F.greatest(F.count("*") - crowded_above, F.lit(0)) / _MAX_BAND_SIZE)
            + 1
        )
        return rows.groupBy("_cell").agg(
            F.count("*").alias(side), n_bands.alias(f"{side}_bands")
        )

    left = in_cells(grid.box_cells(circles), centres.columns)
    right = in_cells(
        grid.point_cells(points, grid.levels_in_use(circles)), points.columns
    )
    cells = materialize(loads(left, "_left").join(loads(right, "_right"), "_cell"))
    n_rows = (
        cells.selectExpr("sum(_left * _right_bands + _right * _left_bands)").first()[0]
        or 0
    )
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(cores, n_rows // (_ROWS_PER_BUCKET * _BUCKETS_PER_TASK))

    # Few centres leave most points out of reach, and those need not be shuffled.
    bands, how = cells.drop("_left", "_right"), "inner"
    if not fits_broadcast(bands):
        bands, how = (
            bands.where(F.col("_left_bands") * F.col("_right_bands") > 1),
            "left",
        )

    def tiled(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        return (
            rows.join(F.broadcast(bands), "_cell", how)
            .withColumn(own, F.pmod(F.xxhash64(name), _n_bands(own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), _n_bands(other) - 1)))
            .withColumn("_tile", F.xxhash64("_cell", "_left", "_right"))
            .withColumn("_pool", F.pmod("_tile", F.lit(n_tasks * _BUCKETS_PER_TASK)))
            .drop(*cells.columns, *spent)
            .repartition(n_tasks, "_pool")
        )

    return tiled(left, "search", "_left", "_right"), tiled(
        right, "id", "_right", "_left"
    )


def _n_bands(side: str) -> Column:
    return F.coalesce(f"{side}_bands", F.lit(1))
