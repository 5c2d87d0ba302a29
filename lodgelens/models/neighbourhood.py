"""Predict neighbourhood names without boundary data, by weighted voting among labelled listings.

Votes are counted on grids of several resolutions, each also offset by half a cell to reduce edge
effects. Small cells dominate where they have votes, and large cells act as a fallback.
There is no pairwise join, so the cost does not depend on listing density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION, has_position
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.tasks import task_count

# Maps each cell size in degrees to the weight of a cell whose votes all agree.
CELL_WEIGHTS = {0.005: 100_000, 0.01: 100_000, 0.02: 30_000, 0.08: 1_000}

# Pseudo-count added to each cell's vote total, to down-weight cells with few votes.
_SMOOTHING_VOTES = 2


def predict_neighbourhoods(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return id, held_out, ``declared`` and ``predicted`` name for each listing with coordinates.

    ``declared`` is set only if ``mapping`` has exactly one distinct name for the listing.
    ``predicted`` is null if no labelled listing is nearby.
    """
    min_name = F.min("neighbourhood")
    max_name = F.max("neighbourhood")
    labels = mapping.groupBy("id").agg(
        F.when(min_name == max_name, min_name).alias("declared")
    )
    points = listings.where(has_position()).select("id", "held_out", *POSITION)
    points = materialize(points.join(labels, "id", "left"))

    training = _explode_grid_cells(
        points.where(~F.col("held_out") & F.col("declared").isNotNull())
    )
    votes = training.groupBy(
        "cell", "weight", F.col("declared").alias("predicted")
    ).count()
    cell_totals = votes.groupBy("cell").agg(
        (F.sum("count") + _SMOOTHING_VOTES).alias("turnout")
    )
    # Integer sums are order-independent, which keeps predictions deterministic.
    support = F.ceil(F.col("weight") * F.col("count") / F.col("turnout"))
    model = materialize(votes.join(cell_totals, "cell").withColumn("support", support))

    # The join emits a row per name in each of a listing's cells, so size tasks for that fan-out.
    names_per_cell = model.agg(F.sum("turnout") / F.sum("count")).first()[0] or 0
    n_tasks = task_count(points, growth=2 * len(CELL_WEIGHTS) * names_per_cell)
    scores = (
        lookup_join(
            _explode_grid_cells(points),
            model.select("cell", "predicted", "support"),
            ["cell"],
        )
        .repartition(n_tasks, "id")
        .groupBy("id", "predicted")
        .agg(F.sum("support").alias("support"))
    )
    predictions = top_k(scores, ["id"], [F.desc("support"), "predicted"], 1)
    return points.join(predictions, "id", "left").select(
        "id", "held_out", "declared", "predicted"
    )


def _explode_grid_cells(points: DataFrame) -> DataFrame:
    size, shift = F.col("size"), F.col("shift")
    cell = F.xxhash64(
        size, shift, *(F.floor(F.col(name) / size + shift) for name in POSITION)
    )
    weights_by_size = F.map_from_arrays(
        F.lit(list(CELL_WEIGHTS)), F.lit(list(CELL_WEIGHTS.values()))
    )
    return (
        points.select("*", F.explode(weights_by_size).alias("size", "weight"))
        .withColumn("shift", F.explode(F.lit([0.0, 0.5])))
        .withColumn("cell", cell)
    )
