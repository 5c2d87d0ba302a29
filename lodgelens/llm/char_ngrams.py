"""Hashed character n-gram features for the classifiers, computed over whole texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm.arrays import mark_run_starts

# Process texts in chunks of about this many bytes so that their arrays fit in the CPU cache.
CHUNK_BYTES = 2**18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Non-alphanumeric ASCII is treated as a space. The last entry covers all non-ASCII code points.
_IS_SEPARATOR = np.array([not chr(code).isalnum() for code in range(128)] + [False])


def hash_ngrams(
    texts: pa.Array, ngram_sizes: Sequence[int], n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``ngram_sizes``, yield every n-gram's text index and ``n_bits``-bit hash bucket.

    Texts are lowercased and padded with a space at each end so n-grams capture word boundaries.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    codes = np.where(_IS_SEPARATOR.take(codes, mode="clip"), np.uint32(ord(" ")), codes)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )

    hashes = np.ones(len(codes) + 1, np.uint32)
    for n in range(1, min(max(ngram_sizes), len(codes)) + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[n - 1 :]) * _HASH_MULTIPLIER
        if n in ngram_sizes:
            in_same_text = text_indices[: len(hashes)] == text_indices[n - 1 :]
            yield text_indices[n - 1 :][in_same_text], hashes[in_same_text] >> (
                32 - n_bits
            )


def get_distinct_ngrams(
    texts: pa.Array,
    ngram_sizes: Sequence[int],
    n_bits: int,
    bucket_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, bucket) pairs, filtered by ``bucket_mask`` if given."""
    pairs = [np.empty(0, np.int64)]
    for text_indices, buckets in hash_ngrams(texts, ngram_sizes, n_bits):
        if bucket_mask is not None:
            selected = np.flatnonzero(bucket_mask.take(buckets))
            text_indices = text_indices[selected]
            buckets = buckets[selected]
        pairs.append(text_indices.astype(np.int64) << n_bits | buckets)
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[mark_run_starts(sorted_pairs)]
    return distinct_pairs >> n_bits, distinct_pairs & (2**n_bits - 1)
