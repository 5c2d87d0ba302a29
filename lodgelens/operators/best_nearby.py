"""The best-scoring points around each of many centres, exactly.

In a crowded area, scoring and sorting everything within reach of every centre would be quadratic.
There the points are dealt into waves, each a fixed factor larger than the one before. What a
centre has found so far sets a bar, and the join lets a point of a later wave through only if it
could beat that bar. About ``depth`` times the factor get through per wave, whatever the crowd.
A later wave's points are bundled, so that one test turns most of them away unseen.
Elsewhere all points are in the first wave, and this is a single join.

That serves any score that is a column. One that can be computed on arrays needs no waves, and is
far cheaper: see ``BestNearby.find_rated``.
"""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.numbers import clamp
from lodgelens.operators import grid
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.nearby_tiles import ScorerFactory, top_candidates_per_tile
from lodgelens.operators.proximity import Bundling, radius_join
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize, release

# An area is crowded when a grid cell of some seven kilometres has more points than this.
DENSITY_THRESHOLD = 2048
_AREA_LEVEL = -2
_ROUND_GROWTH_FACTOR = 8

# Searches are cut in classes by depth: up to this depth, and from there on by factors of four.
_MAX_SHALLOW_DEPTH = 64


class BestNearby:
    """Materialized points with an ``id``, prepared for searches among those with equal ``keys``."""

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        crowded_above: int = DENSITY_THRESHOLD,
    ):
        self._points = points
        self._keys = keys
        self._crowded_above = crowded_above

    @cached_property
    def _waves(self) -> list[DataFrame]:
        points = self._points
        area = [*self._keys, *grid.CELL]
        in_areas = grid.point_cells(points, [_AREA_LEVEL])
        crowds = in_areas.groupBy(*area).agg(F.count("*").alias("_crowd"))
        crowds = crowds.where(F.col("_crowd") > self._crowded_above)
        largest = crowds.agg(F.max("_crowd")).first()[0]
        if not largest:
            return [points]
        first_size = self._crowded_above / _ROUND_GROWTH_FACTOR
        last_wave = math.ceil(math.log(largest / first_size, _ROUND_GROWTH_FACTOR))
        turn = F.pmod(F.xxhash64("id"), "_crowd") + 1
        wave = clamp(
            F.ceil(F.log(float(_ROUND_GROWTH_FACTOR), turn / first_size)), 0, last_wave
        )
        crowded = lookup_join(in_areas, materialize(crowds), area, "left")
        dealt = materialize(crowded.select(*points.columns, wave.alias("_wave")))
        return [
            dealt.where(F.col("_wave") == number) for number in range(last_wave + 1)
        ]

    def find_rated(
        self,
        searches: DataFrame,
        rater: ScorerFactory,
        details: Sequence[str] = (),
        score_type: str = "double",
        n_tasks: int | None = None,
    ) -> DataFrame:
        """The result of ``find``, where a ``rater`` applies the condition and gives the score.

        It takes one pass, in which no pair becomes a row unless it is among the best of its tile.
        The rows are not stored, and stay partitioned by ``search``: over ``n_tasks``, if given.
        """
        found = top_candidates_per_tile(
            searches, self._points, self._keys, rater, details, self._crowded_above
        )
        if n_tasks:
            found = found.repartition(n_tasks, "search")
        best_first = Window.partitionBy("search").orderBy(
            _merit(F.col("score")).desc(), "id"
        )
        return (
            found.withColumn("place", F.row_number().over(best_first))
            .where("place <= depth")
            .withColumn("score", F.col("score").cast(score_type))
            .drop("depth")
        )

    def find(
        self,
        searches: DataFrame,
        condition: Column,
        score: Column,
        at_most: Column,
        details: Sequence[str] = (),
        bundling: Bundling | None = None,
    ) -> DataFrame:
        """search, place, id, score, distance and ``details`` of each search's best points.

        Searches are materialized centres for ``radius_join``, with a unique ``search`` and the
        ``depth`` wanted. Points that meet ``condition`` are placed by ``score``, which must not be
        negative, with nulls last and ties by id. ``at_most`` must never be below ``score``. A
        ``bundling`` must give the best case of ``id`` and of all that the two read from a point.
        """
        depth_class = F.ceil(
            F.log(4.0, F.greatest(F.col("depth") / _MAX_SHALLOW_DEPTH, F.lit(1.0)))
        )
        deepest = searches.groupBy(depth_class).max("depth").collect()
        depths = sorted(depth for _, depth in deepest) or [0]
        classes = [
            F.col("depth").between(low + 1, high)
            for low, high in zip([0, *depths], depths)
        ]
        loses_a_tie = F.when(F.col("id") > F.col("_bar_id"), 1).otherwise(0)
        could_enter = _merit(at_most) >= F.col("_bar") + loses_a_tie

        def scored(pairs: DataFrame) -> DataFrame:
            kept = pairs.select(
                "search", "depth", "id", score.alias("score"), "distance", *details
            )
            return kept.withColumn("_merit", _merit(F.col("score")))

        def cut(candidates: DataFrame) -> DataFrame:
            # A class's filter reaches the searches, so each pair is still formed only once.
            placed = (
                top_k(
                    candidates.where(own),
                    ["search"],
                    [F.desc("_merit"), "id"],
                    depth,
                    "place",
                )
                for own, depth in zip(classes, depths)
            )
            return materialize(reduce(DataFrame.union, placed).where("place <= depth"))

        best = cut(scored(radius_join(searches, self._waves[0], self._keys, condition)))
        for wave in self._waves[1:]:
            last = best.where(F.col("place") == F.col("depth")).select(
                "search", "_merit", "id"
            )
            barred = searches.join(
                last.toDF("search", "_bar", "_bar_id"), "search", "left"
            )
            # A search that is still short of its depth takes anything, even a null score.
            barred = materialize(barred.fillna({"_bar": -2}))
            entrants = radius_join(
                barred, wave, self._keys, condition & could_enter, bundling
            )
            superseded = best
            best = cut(scored(entrants).union(best.drop("place")))
            release(superseded, barred)
        return best.drop("depth", "_merit")


def _merit(score: Column) -> Column:
    """A score to twelve decimals, so that those that differ only by rounding tie; -1 for null."""
    return F.coalesce(F.floor(score * 1e12 + 0.5), F.lit(-1))
