"""Bitset encoding of string arrays, so an intersection size costs a few machine instructions.

The most frequent items are packed into a 64-bit mask. Other items and duplicates go in an overflow
array, so intersections have multiset semantics and are exact for any vocabulary.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.numbers import bit_mask
from lodgelens.functions.text import number_duplicates

_BITS = 64


def pack_item_sets(df: DataFrame, items_col: str) -> DataFrame:
    """Replace the string array in ``items_col`` with its packed encoding, preserving nulls.

    Packed sets are comparable only with others from the same call.
    """
    item_counts = (
        df.select(F.explode_outer(items_col).alias("item"))
        .dropna()
        .groupBy("item")
        .count()
    )
    top_items = [
        row.item for row in item_counts.orderBy(F.desc("count"), "item").head(_BITS)
    ]
    vocabulary = F.lit(top_items).cast("array<string>")

    def set_bit(bits: Column, position: Column) -> Column:
        return F.when(position > 0, bits.bitwiseOR(bit_mask(position - 1))).otherwise(
            bits
        )

    positions = F.transform(items_col, lambda item: F.array_position(vocabulary, item))
    fits_in_bitset = F.bit_count("_bits") == F.size(items_col)
    overflow = F.array_except(number_duplicates(F.col(items_col)), vocabulary)
    packed = F.struct(
        F.col("_bits").alias("bits"),
        F.when(fits_in_bitset, F.array()).otherwise(overflow).alias("rest"),
    )
    return (
        df.withColumn("_bits", F.aggregate(positions, F.lit(0).cast("long"), set_bit))
        .withColumn(items_col, F.when(F.col(items_col).isNotNull(), packed))
        .drop("_bits")
    )


def size(packed: Column) -> Column:
    """Return the number of items in a packed set."""
    return F.bit_count(packed["bits"]) + F.array_size(packed["rest"])


def overlap(left: Column, right: Column) -> Column:
    """Return the intersection size of two packed sets, or null if either is null."""
    both_have_overflow = (F.array_size(left["rest"]) > 0) & (
        F.array_size(right["rest"]) > 0
    )
    overflow_overlap = F.when(
        both_have_overflow, F.size(F.array_intersect(left["rest"], right["rest"]))
    )
    return F.bit_count(
        left["bits"].bitwiseAND(right["bits"])
    ) + overflow_overlap.otherwise(0)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two packed sets, or null if both are empty."""
    n_shared = overlap(left, right)
    return F.try_divide(n_shared, size(left) + size(right) - n_shared)


def make_overlap_kernel(null_value: int) -> Callable[[pa.Array, pa.Array], Callable]:
    """Build a vectorized ``overlap`` for two Arrow arrays of packed sets.

    The kernel compares one row of the left array with selected rows of the right array. The
    functions are nested so that they are pickled by value.
    """

    def prepare(
        left: pa.Array, right: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        (left_bits, left_overflow), (right_bits, right_overflow) = (
            left.flatten(),
            right.flatten(),
        )
        left_bits, right_bits = (
            bits.fill_null(0).to_numpy().view(np.uint64)
            for bits in (left_bits, right_bits)
        )
        left_overflow, right_is_null = (
            left_overflow.to_pylist(),
            right.is_null().to_numpy(zero_copy_only=False),
        )
        inverted_index = defaultdict(list)
        for row, items in enumerate(right_overflow.to_pylist()):
            for item in items or ():
                inverted_index[item].append(row)
        inverted_index = {item: np.array(rows) for item, rows in inverted_index.items()}

        def compute_overlaps(left_row: int, right_rows: np.ndarray) -> np.ndarray:
            if left_overflow[left_row] is None:
                return np.full(len(right_rows), null_value)
            n_shared = np.bitwise_count(
                right_bits[right_rows] & left_bits[left_row]
            ).astype(int)
            for item in left_overflow[left_row]:
                if (rows := inverted_index.get(item)) is not None:
                    n_shared += (
                        rows.take(rows.searchsorted(right_rows), mode="clip")
                        == right_rows
                    )
            return np.where(right_is_null[right_rows], null_value, n_shared)

        return compute_overlaps

    return prepare
