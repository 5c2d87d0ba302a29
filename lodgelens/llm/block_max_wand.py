"""Block-max WAND over a single shard, vectorised across a block of queries.

Each query has a threshold, the score of its current k-th best document, which rises as the shard
is scanned (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). All
posting lists share block boundaries, so cursors advance a block at a time using array operations:

1. A query can skip a block without reading any postings if the sum of its terms' block maxima is
   below its threshold.
2. Short posting lists are scored one batch of documents at a time. A query can skip the batch if
   its best partial score plus the maxima of the long lists is below the threshold.
3. For the remaining queries, the long lists tighten that upper bound in single precision. Documents
   that still meet the threshold are the pivots, and only those are fully scored.

The query-side index is built once per shard. Pruning queries requires copying it, so this is done
only when enough of them can be dropped.

Scores are integer multiples of ``SCORE_UNIT``. Their sums are exact in any order, so a document has
the same score in any shard and ties are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from lodgelens.llm import arrays
from lodgelens.llm.postings import PostingBlock

SCORE_UNIT = 2.0**-30

# A posting list is long if it covers at least this fraction of all query-document pairs. Long lists
# are scored in one matrix product, which beats per-posting scoring above this density.
_LONG_LIST_FRACTION = 1 / 220
_MAX_LONG_LISTS = 3072
_MATRIX_CELLS_PER_POSTING = 4

# Several times the relative error of a single-precision sum over _MAX_LONG_LISTS lists.
_SCORE_TOLERANCE = 2.0**-10

# Copy out the active queries for a block or document batch if at most this fraction is active.
_BLOCK_COPY_FRACTION = 1 / 4
_RUN_COPY_FRACTION = 2 / 3

_CHUNK_SIZE = 16
_CHUNKS_PER_BATCH = 2**11
_DOCUMENTS_PER_BATCH = 256
_PIVOTS_PER_BATCH = 64

# Parallel arrays with one entry per posting: term index, document index and value.
Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring function with corpus-wide statistics."""

    n_documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freq: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))

    def impact(
        self, idf: np.ndarray, tf: np.ndarray, mean_gap: np.ndarray
    ) -> np.ndarray:
        """Return a term's score contribution. ``mean_gap`` is document length divided by ``tf``."""
        damping = self.k1 * ((1 - self.b) / tf + self.b * mean_gap / self.mean_length)
        return np.ceil(idf * (self.k1 + 1) / (1 + damping) / SCORE_UNIT)


class _QueryIndex:
    """Inverted index from each term to its positions in ``queries`` and query term frequencies.

    Posting lists are padded to whole chunks, which are much faster to fetch than single postings.
    The lists of the ``common`` terms are also stored as columns of ``matrix``, longest first.
    """

    def __init__(
        self,
        queries: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        query_tf: np.ndarray,
    ):
        self.queries, self.sizes = queries, sizes
        self._n_chunks = -(-sizes // _CHUNK_SIZE)
        self._starts = arrays.sizes_to_offsets(self._n_chunks)
        shape = self._starts[-1], _CHUNK_SIZE
        # Padding has zero weight, and accumulating it is faster when it is spread across queries.
        self._members = np.resize(np.arange(len(queries), dtype=np.uint16), shape)
        self._repeats = np.zeros(shape, np.min_scalar_type(query_tf.max(initial=0)))
        indices = arrays.concat_ranges(self._starts[:-1] * _CHUNK_SIZE, sizes)
        self._members.ravel()[indices], self._repeats.ravel()[indices] = (
            members,
            query_tf,
        )

        max_columns = min(
            _MAX_LONG_LISTS, _MATRIX_CELLS_PER_POSTING * len(members) // len(queries)
        )
        common = np.flatnonzero(sizes >= _LONG_LIST_FRACTION * len(queries))
        self.common = common[np.argsort(-sizes[common])[:max_columns]]
        self.columns = np.full(len(sizes), len(self.common), np.int16)
        self.columns[self.common] = np.arange(len(self.common))
        indices = arrays.concat_ranges(
            arrays.sizes_to_offsets(sizes)[self.common], sizes[self.common]
        )
        self.matrix = np.zeros((len(queries), len(self.common)), np.float32)
        self.matrix[members[indices], arrays.get_parent_indices(sizes[self.common])] = (
            query_tf[indices]
        )

    def reaching(
        self, thresholds: np.ndarray, terms: np.ndarray, maxima: np.ndarray
    ) -> Self | None:
        """Return an index of at least the queries whose upper bounds meet their ``thresholds``.

        Bounds come from the block ``maxima`` of the sorted ``terms``. Returns None if none qualify.
        """
        column_maxima = np.zeros(len(self.common) + 1, np.float32)
        column_maxima[self.columns[terms]] = maxima
        if (
            np.mean(self.matrix @ column_maxima[:-1] >= thresholds)
            > _BLOCK_COPY_FRACTION
        ):
            return self
        chunks = arrays.concat_ranges(self._starts[terms], self._n_chunks[terms])
        members, values = self._products(chunks, maxima.repeat(self._n_chunks[terms]))
        is_active = np.bincount(members, values, len(thresholds)) >= thresholds
        if not is_active.any():
            return None
        if is_active.mean() > _BLOCK_COPY_FRACTION:
            return self
        query_tf = self._repeats.take(chunks, axis=0).ravel()
        selected = np.flatnonzero(is_active.take(members) & (query_tf > 0))
        selected_terms = terms.repeat(self._n_chunks[terms])[selected // _CHUNK_SIZE]
        sizes = np.bincount(selected_terms, minlength=len(self.sizes))
        new_indices = np.cumsum(is_active) - 1
        return type(self)(
            self.queries[is_active],
            sizes,
            new_indices[members[selected]],
            query_tf[selected],
        )

    def scores(self, postings: Postings, n_documents: int) -> np.ndarray:
        """Sum the impacts in ``postings`` into a document-by-query score matrix."""
        terms, docs, impacts = postings
        n_chunks = self._n_chunks[terms]
        chunks = arrays.concat_ranges(self._starts[terms], n_chunks)
        row_offsets = (docs * len(self.queries)).repeat(n_chunks)
        impacts = impacts.repeat(n_chunks)
        scores = np.zeros(n_documents * len(self.queries))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            members, values = self._products(chunks[batch], impacts[batch])
            flat_indices = row_offsets[batch].repeat(_CHUNK_SIZE)
            flat_indices += members
            np.add.at(scores, flat_indices, values)
        return scores.reshape(n_documents, -1)

    def _products(
        self, chunks: np.ndarray, impacts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's query index and its term frequency times its chunk's impact."""
        values = impacts.repeat(_CHUNK_SIZE)
        values *= self._repeats.take(chunks, axis=0).ravel()
        return self._members.take(chunks, axis=0).ravel(), values


class TopKCollector:
    """Collects the top ``k`` documents for each query in a block, given each term's ``idf``."""

    def __init__(self, queries: PostingBlock, idf: np.ndarray, bm25: Bm25, k: int):
        self._query_ids = queries.ids.copy()
        self._terms = queries.terms.copy()
        self._idf, self._bm25, self._k = idf, bm25, k
        indices = np.arange(len(queries.ids))
        self._askers = _QueryIndex(
            indices, queries.sizes.copy(), queries.members, queries.counts
        )
        self._scores = np.zeros((len(queries.ids), k))
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.n_fully_scored = 0

    def hits(self) -> dict[str, np.ndarray]:
        rows, ranks = np.nonzero(self._scores)
        return {
            "query_id": self._query_ids[rows],
            "doc_id": self._ids[rows, ranks],
            "score": self._scores[rows, ranks] * SCORE_UNIT,
        }

    def visit(self, block: PostingBlock) -> None:
        """Update the top-k results with the documents in one block."""
        query_terms, block_terms = _intersect_indices(self._terms, block.terms)
        maxima = self._bm25.impact(
            self._idf[query_terms],
            block.max_count[block_terms],
            block.min_gap[block_terms],
        )
        query_index = self._askers.reaching(
            self._floors(self._askers.queries), query_terms, maxima
        )
        if query_index is None:
            return
        selected = np.flatnonzero(query_index.sizes[query_terms])
        query_terms = query_terms[selected]
        block_terms = block_terms[selected]
        for batch, (term_indices, docs, tf) in _iter_document_batches(
            block, block_terms
        ):
            terms = query_terms[term_indices]
            impacts = self._bm25.impact(
                self._idf[terms], tf, block.lengths[batch][docs] / tf
            )
            self._visit_run(query_index, block.ids[batch], (terms, docs, impacts))

    def _visit_run(
        self, query_index: _QueryIndex, doc_ids: np.ndarray, postings: Postings
    ) -> None:
        short_postings, long_impacts = _split_postings_by_length(
            query_index, postings, len(doc_ids)
        )
        partial_scores = query_index.scores(short_postings, len(doc_ids))
        impacts_f32 = long_impacts.astype(np.float32)
        queries = query_index.queries
        query_tf = query_index.matrix[:, : long_impacts.shape[1]]
        thresholds = self._floors(queries)
        is_active = (
            partial_scores.max(axis=0) + query_tf @ impacts_f32.max(axis=0)
            >= thresholds
        )
        if is_active.mean() <= _RUN_COPY_FRACTION:
            queries = queries[is_active]
            query_tf = query_tf[is_active]
            thresholds = thresholds[is_active]
            partial_scores = partial_scores.compress(is_active, axis=1)

        estimates = impacts_f32 @ query_tf.T
        np.add(estimates, partial_scores, out=estimates, dtype=np.float32)
        docs, columns = _find_pivots(estimates, thresholds, self._k)
        scores = partial_scores[docs, columns]
        for start in range(0, len(docs), _PIVOTS_PER_BATCH):
            batch = slice(start, start + _PIVOTS_PER_BATCH)
            scores[batch] += np.vecdot(
                query_tf[columns[batch]], long_impacts[docs[batch]]
            )
        self.n_fully_scored += len(scores)
        self._offer(queries[columns], doc_ids[docs], scores)

    def _floors(self, queries: np.ndarray) -> np.ndarray:
        """Return the query thresholds, lowered to allow for single-precision rounding error."""
        return (
            np.maximum(self._scores[queries, -1], 1) * (1 - _SCORE_TOLERANCE)
        ).astype(np.float32)

    def _offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge hits into each query's top k by score, breaking ties by lowest document id."""
        k = self._k
        kth_scores = self._scores[queries, -1]
        kth_ids = self._ids[queries, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (doc_ids < kth_ids)
        changed = np.unique(queries[is_better])
        queries = np.concatenate([np.repeat(changed, k), queries[is_better]])
        all_scores = np.concatenate([self._scores[changed].ravel(), scores[is_better]])
        all_ids = np.concatenate([self._ids[changed].ravel(), doc_ids[is_better]])
        order = np.lexsort((all_ids, -all_scores, queries))
        top_k = order[
            np.flatnonzero(arrays.mark_run_starts(queries[order]))[:, None]
            + np.arange(k)
        ]
        self._scores[changed], self._ids[changed] = all_scores[top_k], all_ids[top_k]


def _intersect_indices(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared values in each of two sorted arrays."""
    if len(a) > len(b):
        return _intersect_indices(b, a)[::-1]
    b_indices = np.searchsorted(b, a)
    a_indices = np.flatnonzero(b.take(b_indices, mode="clip") == a)
    return a_indices, b_indices[a_indices]


def _iter_document_batches(
    block: PostingBlock, terms: np.ndarray
) -> Iterator[tuple[slice, Postings]]:
    """Yield evenly sized document batches with their postings for ``terms``, in document order."""
    postings = arrays.concat_ranges(
        arrays.sizes_to_offsets(block.sizes)[terms], block.sizes[terms]
    )
    docs = block.members[postings]
    tf = block.counts[postings]
    term_indices = arrays.get_parent_indices(block.sizes[terms])
    order = np.argsort(docs, kind="stable")
    n_terms = np.bincount(docs, minlength=len(block.ids))
    offsets = arrays.sizes_to_offsets(n_terms)
    n_batches = -(-len(block.ids) // _DOCUMENTS_PER_BATCH)
    for i in range(n_batches):
        batch = slice(
            i * len(block.ids) // n_batches, (i + 1) * len(block.ids) // n_batches
        )
        indices = order[offsets[batch.start] : offsets[batch.stop]]
        if len(indices):
            yield batch, (
                term_indices[indices],
                arrays.get_parent_indices(n_terms[batch]),
                tf[indices],
            )


def _split_postings_by_length(
    query_index: _QueryIndex, postings: Postings, n_docs: int
) -> tuple[Postings, np.ndarray]:
    """Return the short-list postings and a dense document-by-term matrix of long-list impacts.

    The long lists are a prefix of ``query_index.common``. The cutoff affects only performance.
    """
    terms, docs, impacts = postings
    columns = query_index.columns[terms]
    doc_freq = np.bincount(columns, minlength=len(query_index.common) + 1)[:-1]
    density = (
        doc_freq
        * query_index.sizes[query_index.common]
        / (n_docs * len(query_index.queries))
    )
    n_long = int(np.argmax(np.append(0, np.cumsum(density - _LONG_LIST_FRACTION))))
    long_indices = np.flatnonzero(columns < n_long)
    short_indices = np.flatnonzero(columns >= n_long)
    long_impacts = np.zeros((n_docs, n_long))
    long_impacts.ravel()[docs[long_indices] * n_long + columns[long_indices]] = impacts[
        long_indices
    ]
    return (
        terms[short_indices],
        docs[short_indices],
        impacts[short_indices],
    ), long_impacts


def _find_pivots(
    estimates: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of ``estimates`` that may be in their column's top k."""
    is_candidate = estimates >= thresholds
    if np.count_nonzero(is_candidate) > len(thresholds) and len(estimates) > k:
        # While a threshold is still low, the batch's k-th best estimate is a tighter bound.
        loose_cols = np.flatnonzero(is_candidate.sum(axis=0, dtype=np.uint16) > k)
        thresholds = thresholds.copy()
        batch_thresholds = np.partition(estimates.T[loose_cols], -k, axis=1)[:, -k] * (
            1 - _SCORE_TOLERANCE
        )
        thresholds[loose_cols] = np.maximum(thresholds[loose_cols], batch_thresholds)
        is_candidate = estimates >= thresholds
    return np.divmod(np.flatnonzero(is_candidate), len(thresholds))
