"""Inverted index blocks, each holding the posting lists for a bounded number of documents."""

import string
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm import arrays

# Documents are reordered within windows of about _WINDOW_POSTINGS postings, or the capacity of
# _WINDOW_BLOCKS blocks if that is larger. Text is tokenized in chunks of _CHUNK_BYTES.
_WINDOW_POSTINGS = 3 * 2**20
_WINDOW_BLOCKS = 2
_CHUNK_BYTES = 2**20

# A block is flushed early if its documents exceed this many postings each.
_POSTINGS_PER_DOCUMENT = 512

_LARGE_CLUSTER_FRACTION = 1 / 20

# Arrays read only inside tasks are stored as binary, which Spark passes through without decoding.
_PACKED_DTYPES = dict(
    lengths="<u4", max_count="<u4", min_gap="<u4", members="<u2", counts="<u4"
)

BLOCK_SCHEMA = pa.schema(
    [("ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64()))]
    + [("sizes", pa.list_(pa.int32())), ("n_words", pa.int64())]
    + [(name, pa.binary()) for name in _PACKED_DTYPES]
)


class PostingBlock(NamedTuple):
    """Document ``ids`` and ``lengths``, with sorted ``terms`` and their posting list ``sizes``.

    Each posting is a block-local document index in ``members`` and a term frequency in ``counts``.
    A posting list's ``max_count`` and ``min_gap`` (the minimum ratio of document length to term
    frequency) bound its scores for any scoring parameters and corpus statistics.
    """

    ids: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    max_count: np.ndarray
    min_gap: np.ndarray
    members: np.ndarray
    counts: np.ndarray

    @classmethod
    def read_all(cls, rows: pa.RecordBatch | pa.Table) -> Iterator[Self]:
        def read_array(name: str, row_idx: int) -> np.ndarray:
            if name in _PACKED_DTYPES:
                return np.frombuffer(
                    rows[name][row_idx].as_buffer(), _PACKED_DTYPES[name]
                )
            return rows[name][row_idx].values.to_numpy()

        return (
            cls(*(read_array(name, row_idx) for name in cls._fields))
            for row_idx in range(len(rows))
        )

    def as_row(self) -> pa.RecordBatch:
        row = {
            name: [
                (
                    values.astype(_PACKED_DTYPES[name]).tobytes()
                    if name in _PACKED_DTYPES
                    else values
                )
            ]
            for name, values in self._asdict().items()
        }
        return pa.record_batch(
            {**row, "n_words": [self.lengths.sum()]}, schema=BLOCK_SCHEMA
        )


def build_inverted_index(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[PostingBlock]:
    """Index rows of ``id`` and ``text`` in blocks of at most ``block_size`` documents.

    Documents are sorted by cluster and then by length, and each large cluster starts a new block.
    This separates languages and document lengths, which tightens the block-max score bounds.
    """
    block_capacity = block_size * _POSTINGS_PER_DOCUMENT
    window_size = max(_WINDOW_POSTINGS, _WINDOW_BLOCKS * block_capacity)
    for ids, terms, counts, n_terms, lengths, top_terms in _windows(
        batches, window_size
    ):
        offsets = arrays.sizes_to_offsets(n_terms)
        doc_costs = np.maximum(n_terms, _POSTINGS_PER_DOCUMENT)
        for cluster in _group_by_cluster(
            _compute_cluster_keys(terms, counts, n_terms, top_terms), lengths
        ):
            for span in arrays.chunk_by_size(doc_costs[cluster], block_capacity):
                docs = cluster[span]
                postings = arrays.concat_ranges(offsets[docs], n_terms[docs])
                members = arrays.get_parent_indices(n_terms[docs]).astype(np.uint16)
                yield _build_posting_block(
                    ids[docs], lengths[docs], terms[postings], members, counts[postings]
                )


def _compute_cluster_keys(
    terms: np.ndarray, counts: np.ndarray, n_terms: np.ndarray, top_terms: np.ndarray
) -> np.ndarray:
    """Return each document's cluster key: the 16-bit hash of its highest-scoring term.

    The score is term frequency times the number of documents where that term is the most frequent.
    Using each document's own top term would split a language across all of its common words.
    """
    top_term_counts = np.bincount(
        top_terms[n_terms > 0].astype(np.uint16), minlength=2**16
    )
    hashes = terms.astype(np.uint16)
    nonempty_docs = np.flatnonzero(n_terms)
    scores = (top_term_counts << 16)[hashes]
    scores *= counts
    scores |= hashes
    cluster_keys = np.zeros(len(n_terms), np.int64)
    cluster_keys[nonempty_docs] = (
        np.maximum.reduceat(scores, arrays.sizes_to_offsets(n_terms)[nonempty_docs])
        & 0xFFFF
    )
    return cluster_keys


def _group_by_cluster(
    cluster_keys: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Group document indices by cluster, longest first, appending small clusters to the largest."""
    sizes = np.bincount(cluster_keys)[cluster_keys]
    order = np.lexsort((-lengths, cluster_keys, sizes, sizes < sizes.max()))
    is_start = arrays.mark_run_starts(cluster_keys[order]) & (
        sizes[order] >= _LARGE_CLUSTER_FRACTION * len(order)
    )
    return np.split(order, np.flatnonzero(is_start[1:]) + 1)


def _windows(
    batches: Iterator[pa.RecordBatch], n_postings: int
) -> Iterator[list[np.ndarray]]:
    """Yield the ids and ``_count_terms`` output for consecutive windows of documents."""
    chunks = []
    for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
        chunks.append((chunk["id"].to_numpy().copy(), *_count_terms(chunk["text"])))
        if sum(len(terms) for _, terms, *_ in chunks) >= n_postings:
            window, chunks = [np.concatenate(column) for column in zip(*chunks)], []
            yield window
    if chunks:
        window, chunks = [np.concatenate(column) for column in zip(*chunks)], []
        yield window


def _build_posting_block(
    ids: np.ndarray,
    lengths: np.ndarray,
    terms: np.ndarray,
    members: np.ndarray,
    counts: np.ndarray,
) -> PostingBlock:
    term_order = np.argsort(terms)
    terms = terms[term_order]
    members = members[term_order]
    counts = counts[term_order]
    starts = np.flatnonzero(arrays.mark_run_starts(terms))
    return PostingBlock(
        ids=ids,
        terms=terms[starts],
        sizes=np.diff(starts, append=len(terms)).astype(np.int32),
        lengths=lengths,
        max_count=np.maximum.reduceat(counts, starts),
        min_gap=np.minimum.reduceat(
            lengths.astype(np.uint32)[members] // counts, starts
        ),
        members=members,
        counts=counts,
    )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return term hashes and counts by text, plus each text's unique term count, length and top term.

    A term is a whitespace-delimited word, lowercased and trimmed of ASCII punctuation.
    """
    words, indices, n_words = arrays.split_words(texts)
    encoded = pc.ascii_trim(
        pc.utf8_lower(words), string.punctuation
    ).dictionary_encode()
    term_ids = encoded.indices.to_numpy()[indices]
    is_term = term_ids != pc.index(encoded.dictionary, "").as_py()
    pairs = np.sort((arrays.get_parent_indices(n_words) << 32 | term_ids)[is_term])
    starts = np.flatnonzero(arrays.mark_run_starts(pairs))
    text_indices = pairs[starts] >> 32
    counts = np.diff(starts, append=len(pairs)).astype(np.uint32)
    terms = arrays.hash_words(encoded.dictionary).view(np.int64)[
        pairs[starts] & 0xFFFFFFFF
    ]

    top_terms = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_terms, text_indices, counts.astype(np.int64) << 32 | terms & 0xFFFFFFFF
    )
    n_terms = np.bincount(text_indices, minlength=len(texts))
    lengths = np.bincount(text_indices, counts, len(texts)).astype(np.int64)
    return terms, counts, n_terms, lengths, top_terms & 0xFFFFFFFF
