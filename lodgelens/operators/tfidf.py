"""Term counting and TF-IDF keyword extraction.

A term's score is ``occurrences / distinct tokens * documents / documents with the term``, with no
log scaling, stemming or stop word removal. The empty token counts as a distinct token but is never
scored.

Tokens are exploded with ``explode_outer`` and made non-null before they are indexed. Otherwise
Spark infers a filter on them and tokenizes every text a second time to apply it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import tokenize
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import fits_broadcast, shuffle_partitions
from lodgelens.runtime.tasks import task_count

# Limits on the number and length of terms to broadcast when the full vocabulary is too large.
COMMON_TERMS = 100_000
_MAX_COMMON_TERM_LENGTH = 40


def token_rows(documents: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence, including the empty token.

    A text with no tokens produces one row with a null term.
    """
    return documents.withColumn("term", F.explode_outer(tokenize(F.col(text)))).drop(
        text
    )


def term_counts(documents: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` into one row per ``term``, with its ``occurrences`` and ``n_distinct``.

    Each input row is a whole document, so terms are counted without a shuffle by run-length
    encoding its sorted tokens.
    """
    tokens = F.col("_tokens")
    positions = F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1)))
    run_ends = F.filter(
        positions, lambda i: ~F.get(tokens, i - 1).eqNullSafe(F.get(tokens, i))
    )
    previous_end = F.coalesce(F.get("_run_ends", F.col("_run") - 1), F.lit(0))
    return (
        documents.withColumn(
            "_tokens", F.sort_array(F.coalesce(tokenize(F.col(text)), F.array()))
        )
        .withColumn("_run_ends", run_ends)
        .select("*", F.posexplode_outer("_run_ends").alias("_run", "_end"))
        .select(
            *(name for name in documents.columns if name != text),
            F.get(tokens, F.col("_end") - 1).alias("term"),
            (F.col("_end") - previous_end).cast("long").alias("occurrences"),
            F.size("_run_ends").alias("n_distinct"),
        )
        .where(F.col("term") != "")
    )


class Vocabulary:
    """The corpus size and the document frequency of each term.

    Both are stored in one table of ``term`` and ``df``, computed in a single pass. Every document
    is treated as containing the empty term, so that term's ``df`` is the corpus size.
    """

    def __init__(self, frequencies: DataFrame):
        self.frequencies = materialize(frequencies)

    @classmethod
    def of_texts(
        cls, documents: DataFrame, text: str, target_docs: DataFrame | None = None
    ) -> "Vocabulary":
        """Build a vocabulary from a DataFrame with one document per row.

        If ``target_docs`` is given, only its terms are counted, but still across all documents.
        """
        if target_docs is None:
            return cls(count_documents(documents, text, weight=F.lit(1)))
        target_terms = materialize(
            count_documents(target_docs, text, weight=F.lit(1)).select("term")
        )
        # If there are too many terms to broadcast, counting all terms is cheaper than joining first.
        term_filter = (
            F.broadcast(target_terms) if fits_broadcast(target_terms) else None
        )
        return cls(count_documents(documents, text, F.lit(1), term_filter))

    @property
    def terms(self) -> DataFrame:
        """The ``term`` and ``df`` of all non-empty terms."""
        return self.frequencies.where(F.col("term") != "")

    @property
    def n_documents(self) -> Column:
        """The number of documents, as a scalar subquery."""
        return self.frequencies.where(F.col("term") == "").agg(F.sum("df")).scalar()

    def score(self) -> Column:
        """Return the TF-IDF score of a row with ``occurrences``, ``n_distinct`` and ``df``."""
        # Use a single division of two exact products so that equal ratios give equal scores.
        numerator = F.col("occurrences").cast("double") * self.n_documents
        return numerator / (F.col("n_distinct").cast("double") * F.col("df"))


def join_terms(
    counts: DataFrame, terms: DataFrame, n_common: int = COMMON_TERMS
) -> DataFrame:
    """Join ``counts`` on ``term`` to ``terms``, a materialized table of document frequencies.

    The join key is skewed: a few common terms, including the hot keys, account for nearly all
    rows. Those terms are broadcast so that only rows with rare terms are shuffled.
    """
    if fits_broadcast(terms):
        return counts.join(F.broadcast(terms), "term")
    short_terms = terms.where(F.length("term") <= _MAX_COMMON_TERM_LENGTH)
    common_terms = F.broadcast(
        materialize(short_terms.orderBy(F.desc("df"), "term").limit(n_common))
    )
    rare_counts = counts.join(common_terms, "term", "left_anti").join(
        terms.hint("merge"), "term"
    )
    return counts.join(common_terms, "term").unionByName(rare_counts)


def count_documents(
    documents: DataFrame,
    text: str,
    weight: Column,
    term_filter: DataFrame | None = None,
) -> DataFrame:
    """Compute ``term`` and ``df`` for a ``Vocabulary``. A ``weight`` of -1 retracts a document."""
    terms = F.array_union(tokenize(F.col(text)), F.array(F.lit("")))
    term_rows = documents.select(
        F.explode_outer(terms).alias("term"), weight.alias("df")
    )
    if term_filter is not None:
        term_rows = term_rows.join(term_filter, "term", "left_semi")
    return term_rows.groupBy("term").agg(F.sum("df").alias("df"))


class BagsOfWords:
    """Bag-of-words documents aggregated by key, such as all descriptions in a neighbourhood.

    Each bag is stored as one row per term rather than a single value, so it can be any size.
    """

    def __init__(
        self, texts: DataFrame, key: str, text: str, weight: Column | None = None
    ):
        self.key = key
        occurrences = F.sum(F.lit(1) if weight is None else weight).alias("occurrences")
        self._counts = materialize(
            token_rows(texts, text).groupBy(key, "term").agg(occurrences)
        )
        self._sizes = self._counts.groupBy(key).agg(F.count("term").alias("n_distinct"))

    def vocabulary(self) -> Vocabulary:
        """Build a vocabulary that treats each bag as one document."""
        terms = self._counts.select("term").where(F.col("term") != "")
        terms_with_sentinel = terms.union(self._sizes.select(F.lit("")))
        return Vocabulary(
            terms_with_sentinel.groupBy("term").agg(F.count("*").alias("df"))
        )

    def keywords(self, vocabulary: Vocabulary, k: int) -> DataFrame:
        """Return the top ``k`` terms per bag as rows of key, rank, term and score."""
        # Range partitioning co-locates small bags for early top-k pruning and splits large ones.
        counts = self._counts.repartitionByRange(
            task_count(self._counts), self.key, "term"
        )
        top_terms = _top_k_terms(join_terms(counts, vocabulary.terms), self.key, k)
        with_sizes = top_terms.join(self._sizes, self.key)
        return with_sizes.select(
            self.key, "rank", "term", vocabulary.score().alias("score")
        )


def document_terms(
    documents: DataFrame, key: str, text: str, terms: DataFrame
) -> DataFrame:
    """Apply ``term_counts`` then ``join_terms``, for callers that group the result by ``key``."""
    if fits_broadcast(terms):
        # Repartition before exploding: texts are much cheaper to shuffle than their term rows,
        # which then need no further shuffle.
        documents = documents.repartition(shuffle_partitions(documents), key)
    return join_terms(term_counts(documents, text), terms)


def keywords(
    documents: DataFrame, key: str, text: str, vocabulary: Vocabulary, k: int
) -> DataFrame:
    """Return the top ``k`` terms per document as rows of key, rank, term and score."""
    top_terms = _top_k_terms(
        document_terms(documents, key, text, vocabulary.terms), key, k
    )
    return top_terms.select(key, "rank", "term", vocabulary.score().alias("score"))


def _top_k_terms(counts: DataFrame, key: str, k: int) -> DataFrame:
    # Rank by this ratio alone, since the rest of the score is constant within a document.
    weighted = counts.withColumn("_ratio", F.col("occurrences") / F.col("df"))
    return top_k(weighted, [key], [F.desc("_ratio"), "term"], k)
