"""Sparse TF-IDF document vectors and cosine similarity.

Spark's higher-order functions are interpreted, which is too slow for millions of document pairs,
so the dot product is computed in NumPy. Each vector's entries are packed into one binary value, so
transferring them to Python takes a single copy. The functions are nested so that they are pickled
by value and executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.ranking import rank_all
from lodgelens.operators.tfidf import Vocabulary, document_terms
from lodgelens.runtime.scratch import materialize

# For ``cosine_upper_bound``, terms are bucketed into bands by the base-4 log of document frequency.
_BANDS = 8

# Small batches keep the arrays in the CPU cache.
_PAIRS_PER_STEP = 256

_ENTRY_DTYPE = np.dtype([("term", "<i8"), ("weight", "<f8")])
_TERM_BITS = 40
_FIELDS = {
    "entries": "binary",
    **{f"mask_{band}": "long" for band in range(_BANDS)},
    **{f"norm_{band}": "double" for band in range(_BANDS)},
}


def build_tfidf_vectors(
    documents: DataFrame, key: str, text: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return each document's key and L2-normalized ``vector``.

    Weights are proportional to the TF-IDF scores. Only vectors from the same call are comparable.
    """

    @F.arrow_udf(", ".join(map(" ".join, _FIELDS.items())))
    def to_vector(entry_lists: pa.Array) -> pa.Array:
        n_rows = len(entry_lists)
        row_idx = entry_lists.value_parent_indices().to_numpy()
        term_ids, bands, weights = (
            field.to_numpy() for field in entry_lists.flatten().flatten()
        )
        weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]

        offsets = (
            np.cumsum(np.bincount(row_idx + 1, minlength=n_rows + 1))
            * _ENTRY_DTYPE.itemsize
        )
        packed = np.rec.fromarrays([term_ids, weights], dtype=_ENTRY_DTYPE).tobytes()
        entries = pa.array(
            [packed[start:end] for start, end in zip(offsets, offsets[1:])], pa.binary()
        )

        flat_idx = bands * n_rows + row_idx
        masks = np.zeros(_BANDS * n_rows, np.int64)
        np.bitwise_or.at(
            masks, flat_idx, (1 << term_ids % 31) | (1 << 31 + term_ids % 33)
        )
        norms = np.sqrt(np.bincount(flat_idx, weights**2, _BANDS * n_rows))
        columns = [
            entries,
            *masks.reshape(_BANDS, n_rows),
            *norms.reshape(_BANDS, n_rows),
        ]
        return pa.StructArray.from_arrays(columns, list(_FIELDS))

    band = F.least(F.floor(F.log(4.0, "df")), F.lit(_BANDS - 1))
    terms = rank_all(vocabulary.terms, [], ["df", "term"], "term_no").withColumn(
        "band", band
    )
    entry = F.struct(
        "term_no", "band", (F.col("occurrences") / F.col("df")).alias("weight")
    )
    return (
        document_terms(documents, key, text, materialize(terms))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(key, to_vector("entries").alias("vector"))
    )


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two ``build_tfidf_vectors`` vectors; 0 if either is null."""

    def unpack(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the composite (row, term) keys and the weights of all entries, in order."""
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        entries = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], _ENTRY_DTYPE)
        row_keys = np.repeat(
            np.arange(len(column)) << _TERM_BITS,
            np.diff(offsets) // _ENTRY_DTYPE.itemsize,
        )
        return row_keys + entries["term"], entries["weight"]

    def dot(a: pa.LargeBinaryArray, b: pa.LargeBinaryArray) -> np.ndarray:
        keys, weights = map(np.concatenate, zip(unpack(a), unpack(b)))
        # Merging the two sorted runs makes entries with matching keys adjacent.
        order = np.argsort(keys, kind="stable")
        matches = np.flatnonzero(np.diff(keys[order]) == 0)
        a_idx, b_idx = order[matches], order[matches + 1]
        return np.bincount(
            keys[a_idx] >> _TERM_BITS, weights[a_idx] * weights[b_idx], len(a)
        )

    @F.arrow_udf("double")
    def batched_dot(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (column.fill_null(b"").cast(pa.large_binary()) for column in (a, b))
        products = np.zeros(len(a))
        for start in range(0, len(a), _PAIRS_PER_STEP):
            batch = slice(start, start + _PAIRS_PER_STEP)
            products[batch] = dot(a[batch], b[batch])
        return pa.array(products)

    return batched_dot(left["entries"], right["entries"])


def cosine_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on ``cosine`` in constant time, regardless of document length.

    Each band contributes at most the product of its two norms. Each term sets two bits in its
    band's mask, so a band contributes nothing unless the masks share at least two bits.
    """

    def compute_band_bound(band: int) -> Column:
        mask_field = f"mask_{band}"
        norm_field = f"norm_{band}"
        may_overlap = F.bit_count(left[mask_field].bitwiseAND(right[mask_field])) >= 2
        return F.when(may_overlap, left[norm_field] * right[norm_field]).otherwise(0.0)

    return sum(map(compute_band_bound, range(_BANDS))) * (1 + 1e-9)


def make_cosine_kernel() -> Callable[[pa.Array, pa.Array], Callable]:
    """Build a one-to-many cosine similarity kernel for two arrays of ``entries``.

    The prepared kernel scores one row of the left array against selected rows of the right.
    """

    def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = column.fill_null(b"").to_pylist()
        offsets = np.cumsum([0, *map(len, packed)]) // _ENTRY_DTYPE.itemsize
        return offsets, np.frombuffer(b"".join(packed), _ENTRY_DTYPE)

    def prepare(
        left: pa.Array, right: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        (left_offsets, left_entries), (right_offsets, right_entries) = unpack(
            left
        ), unpack(right)
        encoded = pa.array(
            np.concatenate([left_entries["term"], right_entries["term"]])
        ).dictionary_encode()
        left_terms, right_terms = np.split(
            encoded.indices.to_numpy(), [len(left_entries)]
        )
        dense = np.zeros(len(encoded.dictionary))
        right_weights = right_entries["weight"].copy()

        def compute_similarities(left_row: int, right_rows: np.ndarray) -> np.ndarray:
            sizes = right_offsets[right_rows + 1] - right_offsets[right_rows]
            pair_idx = np.repeat(np.arange(len(right_rows)), sizes)
            entry_idx = (
                np.arange(len(pair_idx))
                + (right_offsets[right_rows + 1] - sizes.cumsum())[pair_idx]
            )
            left_slice = slice(left_offsets[left_row], left_offsets[left_row + 1])
            dense[left_terms[left_slice]] = left_entries["weight"][left_slice]
            products = dense.take(right_terms[entry_idx]) * right_weights[entry_idx]
            dense[left_terms[left_slice]] = 0
            return np.bincount(pair_idx, products, len(right_rows))

        return compute_similarities

    return prepare
