"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgelens.llm.arrays import sizes_to_offsets, concat_ranges, split_words

# Each worker clears its token id cache once the cached words exceed this many bytes.
_CACHE_BYTES = 32 * 2**20

# Words are tokenized in batches of this size, with the marker after each word. This halves the cost.
_WORDS_PER_TEXT = 256
_MARKER = "~"


class Vocabulary:
    """A trained tokenizer and its end-of-text token ``end_id``. Only the driver reads ``path``.

    Set ``by_words`` if the tokenizer discards whitespace and tokenizes each word independently. The
    ids are the same, but each worker caches them per word, which is several times faster.
    """

    def __init__(self, path: str, end_id: int, by_words: bool = False):
        self.end_id = end_id
        self._definition = Path(path).read_text("utf-8")
        self._by_words = by_words
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self._by_words:
            ids, sizes = self._encode_by_words(texts)
        else:
            ids, sizes = self._encode_each(texts.to_pylist())
        return np.insert(ids, sizes_to_offsets(sizes)[1:], self.end_id), sizes + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text], add_special_tokens=False)[0].ids for text in texts
        ]
        sizes = np.array([len(ids) for ids in ids_per_text], np.int64)
        return (
            np.fromiter(chain.from_iterable(ids_per_text), np.uint32, sizes.sum()),
            sizes,
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, indices, n_words = split_words(texts.cast(pa.string()))
        cache_indices = self._entries(words)
        starts = self._starts[cache_indices]
        sizes = (self._starts[cache_indices + 1] - starts)[indices]
        return self._ids[concat_ranges(starts[indices], sizes)], np.diff(
            sizes_to_offsets(sizes)[sizes_to_offsets(n_words)]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget_words()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        words_np = words.to_numpy(zero_copy_only=False)
        batches = (
            words_np[i : i + _WORDS_PER_TEXT]
            for i in range(0, len(words_np), _WORDS_PER_TEXT)
        )
        ids, sizes = zip(*map(self._encode_words, batches))
        self._words = pa.concat_arrays([self._words, words])
        self._starts = np.append(
            self._starts, len(self._ids) + np.cumsum(np.concatenate(sizes))
        )
        self._ids = np.concatenate([self._ids, *ids])

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` as one marker-delimited text, falling back to ``_encode_each`` if ambiguous."""
        marker_ids, _ = self._encode_each([_MARKER])
        ids, _ = self._encode_each([f" {_MARKER} ".join([*words, ""])])
        marker_positions = (
            np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
        )
        if len(marker_positions) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, marker_positions),
            np.diff(marker_positions, prepend=-1) - 1,
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._starts = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)
