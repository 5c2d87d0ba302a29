"""NumPy and Arrow helpers shared by tasks. Ragged arrays are stored as flat values plus sizes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. Oversized items get their own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``chunk_bytes`` bytes to bound memory usage."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``chunk_texts`` to its ``text`` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], chunk_bytes):
            yield batch[chunk]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flat value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of a numeric list array."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, word indices and words per text."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    indices = encoded.indices.to_numpy()
    sizes = pc.list_value_length(tokens).to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_empty = indices == pc.index(encoded.dictionary, "").as_py()
    text_indices = (
        np.searchsorted(sizes_to_offsets(sizes), np.flatnonzero(is_empty), "right") - 1
    )
    n_words = sizes - np.bincount(text_indices, minlength=len(sizes))
    return encoded.dictionary, indices[~is_empty], n_words


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
