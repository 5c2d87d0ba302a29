"""Equi-joins that handle skewed join keys.

A side that fits the session's broadcast threshold is broadcast, which avoids shuffling by key.
Above that threshold, rows are counted per key and skewed keys are salted across several tasks.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import fits_broadcast, shuffle_partitions

# Each split of a skewed key is a quarter of the mean task size, so splits hash evenly across tasks.
_SPLITS_PER_TASK = 4


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared ``keys`` and an optional extra condition, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equals = (lambda a, b: a.eqNullSafe(b)) if nulls_match else operator.eq
    predicates = [
        equals(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Inner- or left-join possibly skewed ``facts`` to a ``lookup`` table with few rows per key.

    When both sides are too large to broadcast, the keys of ``facts`` are scanned a second time to
    detect skew. Pass only the columns needed, and materialize facts that are expensive to compute.
    """
    if fits_broadcast(lookup):
        return equi_join(facts, F.broadcast(lookup), keys, how, condition, nulls_match)
    if fits_broadcast(facts):
        # For a small fact table, such as a micro-batch, prune the lookup to the keys present.
        fact_keys = F.broadcast(facts.select(*keys).distinct())
        pruned_lookup = equi_join(
            lookup, fact_keys, keys, "left_semi", nulls_match=nulls_match
        )
        return equi_join(
            facts, pruned_lookup.hint("merge"), keys, how, condition, nulls_match
        )

    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    skewed_keys = materialize(
        _find_skewed_keys(key_counts, ["_rows"]).select(*keys, "_pieces")
    )
    # Adding the partition ID spreads out even duplicate rows, and is stable across task retries.
    row_hash = F.hash(*_scalar_columns(facts)).cast("long") + F.spark_partition_id()
    salt = F.pmod(row_hash, "_pieces")
    salted = _with_split_counts(facts, skewed_keys, keys).withColumn("_piece", salt)
    replicated = _with_split_counts(lookup, skewed_keys, keys).withColumn(
        "_piece", _explode_range(F.col("_pieces"))
    )
    replicated = replicated.drop("_pieces").hint("merge")
    joined = equi_join(
        salted, replicated, [*keys, "_piece"], how, condition, nulls_match
    )
    return joined.drop("_piece", "_pieces")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may have many distinct rows per key.

    A key's Cartesian product can be huge even when its input is small, so adaptive query execution
    (AQE) would not split it. Large products are split into roughly square tiles by hashing each
    side into bands, and each row is replicated only to the tiles of its own band.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
        .withColumn("_pairs", F.col("_left").cast("double") * F.col("_right"))
    )
    ideal_bands = F.ceil(
        F.sqrt(F.col("_pieces") * (F.col("_left") + 1) / (F.col("_right") + 1))
    )
    left_bands = F.least(ideal_bands, "_pieces")
    band_counts = materialize(
        _find_skewed_keys(key_counts, ["_left", "_right", "_pairs"]).select(
            *keys,
            left_bands.alias("_left_bands"),
            F.ceil(F.col("_pieces") / left_bands).alias("_right_bands"),
        )
    )

    # Assign a key's tiles to tasks round-robin. Hash partitioning would allow collisions, and AQE
    # would coalesce the small partitions.
    n_tasks = shuffle_partitions(left)
    tile_id = F.col("_left_band") * F.col("_right_bands") + F.col("_right_band")
    key_hash = F.hash(
        *(F.col(key).cast(tagged_keys.schema[key].dataType) for key in keys)
    )
    task_id = F.pmod(key_hash + tile_id, n_tasks).cast("int")

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            _with_split_counts(df, band_counts, keys)
            .withColumn(
                f"{side}_band",
                F.pmod(F.xxhash64(*_scalar_columns(df)), f"{side}_bands"),
            )
            .withColumn(
                f"{other_side}_band", _explode_range(F.col(f"{other_side}_bands"))
            )
            .select(*df.columns, tile_id.alias("_tile"), task_id.alias("_task"))
            .repartitionById(n_tasks, "_task")
        )

    left = assign_tiles(left, "_left", "_right")
    right = assign_tiles(right, "_right", "_left")
    joined = equi_join(
        left, right.hint("merge"), [*keys, "_tile", "_task"], condition=condition
    )
    return joined.drop("_tile", "_task")


def _find_skewed_keys(key_counts: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one split, with the split count in ``_pieces``.

    Each such key exceeds one split's share of the total for one of ``count_cols``, so the result
    size is bounded by the number of shuffle partitions, regardless of data volume.
    """
    n_splits = _SPLITS_PER_TASK * shuffle_partitions(key_counts)
    totals = key_counts.agg(
        F.struct(*(F.sum(name).alias(name) for name in count_cols))
    ).scalar()
    shares = [F.try_divide(F.col(name), F.col("_totals")[name]) for name in count_cols]
    return (
        key_counts.withColumn("_totals", totals)
        .withColumn("_pieces", F.ceil(F.greatest(*shares, F.lit(0.0)) * n_splits))
        .where(F.col("_pieces") > 1)
    )


def _with_split_counts(
    df: DataFrame, splits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the split counts for keys from ``_find_skewed_keys``, defaulting to 1 for other keys."""
    count_cols = [name for name in splits.columns if name not in keys]
    return equi_join(df, F.broadcast(splits), keys, "left", nulls_match=True).fillna(
        1, count_cols
    )


def _scalar_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, AtomicType)]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
