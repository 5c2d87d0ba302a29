"""Filter and verify the Jaccard join's candidate pairs within a single tile."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lodgelens.llm.arrays import (
    flatten_lists,
    sizes_to_offsets,
    get_parent_indices,
    mix64,
)

# Batch size for pair comparisons, in 64-bit words.
_WORDS_PER_BATCH = 2**20


class _BitSets:
    """Token sets stored as one bitset per row. Tokens that occur in only one set are omitted."""

    def __init__(self, tokens: np.ndarray, row_indices: np.ndarray, n_sets: int):
        _, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[token_ids]
        bits = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]].astype(np.uint64)
        self._rows = np.zeros(
            (n_sets, np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self._rows, (row_indices[is_shared], bits >> 6), np.uint64(1) << (bits & 63)
        )

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of sets."""
        sizes = np.zeros(len(a), np.int64)
        batch_size = max(_WORDS_PER_BATCH // self._rows.shape[1], 1)
        for i in range(0, len(a), batch_size):
            intersection = (
                self._rows[a[i : i + batch_size]] & self._rows[b[i : i + batch_size]]
            )
            sizes[i : i + batch_size] = np.bitwise_count(intersection).sum(axis=1)
        return sizes


def find_similar_pairs(
    tile: pa.Table, threshold: Fraction, n_orders: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the overlap for each similar pair assigned to this tile.

    Each row has its set's ``size`` and the tokens ``shared`` with other sets, rarest first. Every
    ordering puts tokens unique to one set first, so a set's prefix contains ``n_prefix`` shared
    tokens under all orderings. The first ordering is by rarity; the others each use a different
    hash.
    """
    sizes = tile["size"].to_numpy()
    tokens, n_shared = flatten_lists(tile["shared"])
    row_indices = get_parent_indices(n_shared)

    def meets_threshold(
        overlap: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        union_size = sizes[a] + sizes[b] - overlap
        return (
            overlap.astype(np.int64) * threshold.denominator
            >= union_size * threshold.numerator
        )

    a, b = _generate_candidate_pairs(tile)
    a, b = _apply_mask(
        meets_threshold(np.minimum(n_shared[a], n_shared[b]), a, b), a, b
    )
    a, b = _apply_mask(~_shares_earlier_bucket(tile, a, b), a, b)

    positions = np.arange(len(tokens)) - sizes_to_offsets(n_shared)[row_indices]
    in_prefix = positions < tile["n_prefix"].to_numpy()[row_indices]
    for order in range(n_orders):
        if not len(a):
            return a, b, np.empty(0, np.int64)
        ordered_tokens = tokens
        if order:
            ordered_tokens = tokens[
                np.lexsort((mix64(tokens.view(np.uint64) + order), row_indices))
            ]
        prefixes = _BitSets(
            ordered_tokens[in_prefix], row_indices[in_prefix], len(tile)
        )
        a, b = _apply_mask(prefixes.overlaps(a, b) > 0, a, b)

    overlap = _BitSets(tokens, row_indices, len(tile)).overlaps(a, b)
    return _apply_mask(meets_threshold(overlap, a, b), a, b, overlap)


def label_connected_components(n_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component."""
    root = np.arange(n_rows)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        a, b = _apply_mask(root[a] != root[b], root[a], root[b])
    return root


def _generate_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs in a single-band tile, or the cross product of a tile's two bands."""
    bands = tile["band"].to_numpy()
    low = tile["low_band"][0].as_py()
    high = tile["high_band"][0].as_py()
    if low == high:
        return np.triu_indices(len(tile), 1)
    left = np.flatnonzero(bands == low)
    right = np.flatnonzero(bands == high)
    return np.repeat(left, len(right)), np.tile(right, len(left))


def _shares_earlier_bucket(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that also share a lower-numbered bucket.

    Each pair is processed only in its lowest shared bucket, to avoid duplicate edges.
    """
    buckets, counts = flatten_lists(tile["buckets"])
    is_earlier = buckets < tile["bucket"][0].as_py()
    return (
        _BitSets(
            buckets[is_earlier], get_parent_indices(counts)[is_earlier], len(tile)
        ).overlaps(a, b)
        > 0
    )


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(column[mask] for column in columns)
