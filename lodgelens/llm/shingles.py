"""Hashed word shingle sets, computed over the full text of each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm.arrays import hash_words, sizes_to_offsets, mix64, split_words


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as 64-bit hashes in ascending order.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``width``
    words yields one shingle containing all its words, and a text with no words yields none.
    """
    words, indices, n_words = split_words(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(n_words)
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(hash_words(words)[indices], np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[step : step + len(hashes)]
    hashes = mix64(hashes).view(np.int64)

    starts = offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
