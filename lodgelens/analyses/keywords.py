"""TF-IDF keyword extraction for listings and neighbourhoods. See ``operators.tfidf`` for scoring.

Each listing with a non-null, non-empty description is a document. Filtering to one listing or
neighbourhood restricts which documents are scored, but does not change the reference corpus.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.neighbourhoods import assign_neighbourhoods
from lodgelens.functions.text import tokenize
from lodgelens.operators import text_vectors, tfidf
from lodgelens.operators.frequent import frequent_values
from lodgelens.operators.ranking import rank_all
from lodgelens.operators.tfidf import BagsOfWords, Vocabulary
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import (
    broadcast_if_small,
    fits_broadcast,
    ensure_parallelism,
)
from lodgelens.runtime.tasks import task_count

# Approximate number of new distinct terms that each review adds to a listing's bag of words.
_TERMS_PER_REVIEW = 5

N_KEYWORDS = 100


def select_described_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Select ``id``, ``description`` and ``columns`` from listings with a non-empty description."""
    documents = listings.select("id", "description", *columns).where(
        F.col("description") != ""
    )
    return ensure_parallelism(documents)


def build_listing_vocabulary(
    listings: DataFrame, target_texts: DataFrame | None = None
) -> Vocabulary:
    """Build a vocabulary with one document per listing description; see ``Vocabulary.of_texts``."""
    return Vocabulary.of_texts(
        select_described_listings(listings), "description", target_texts
    )


def compute_term_frequency(listings: DataFrame) -> DataFrame:
    """Compute term ``occurrences`` and ``tf`` (occurrences / distinct tokens) per description."""
    counts = tfidf.term_counts(select_described_listings(listings), "description")
    return counts.withColumn("tf", F.col("occurrences") / F.col("n_distinct")).drop(
        "n_distinct"
    )


def compute_document_frequency(listings: DataFrame) -> DataFrame:
    """Compute each term's ``df``, the corpus's ``n_documents`` and ``idf`` (n_documents / df)."""
    vocabulary = build_listing_vocabulary(listings)
    term_stats = vocabulary.terms.withColumn("n_documents", vocabulary.n_documents)
    return term_stats.withColumn("idf", F.col("n_documents") / F.col("df"))


def extract_listing_keywords(
    listings: DataFrame, listing_id: int | None = None, k: int = N_KEYWORDS
) -> DataFrame:
    """Return id, rank, term and score for the top ``k`` terms of one listing or of each listing."""
    if listing_id is None:
        texts = select_described_listings(listings)
        target_texts = None
    else:
        texts = target_texts = select_described_listings(
            listings.where(F.col("id") == listing_id)
        )
    return tfidf.keywords(
        texts, "id", "description", build_listing_vocabulary(listings, target_texts), k
    )


def build_neighbourhood_documents(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build each neighbourhood's bag of words, with ``occurrences`` and ``n_listings`` per term."""
    return (
        tfidf.term_counts(
            _map_descriptions_to_neighbourhoods(listings, mapping), "description"
        )
        .groupBy("neighbourhood", "term")
        .agg(
            F.sum(F.col("occurrences") * F.col("times")).alias("occurrences"),
            F.count("*").alias("n_listings"),
        )
    )


def extract_neighbourhood_keywords(
    listings: DataFrame,
    mapping: DataFrame,
    name: str | None = None,
    k: int = N_KEYWORDS,
) -> DataFrame:
    """Return the top ``k`` terms of one or each neighbourhood, against the full listing corpus."""
    if name is None:
        texts = _map_descriptions_to_neighbourhoods(listings, mapping)
        target_texts = None
    else:
        target_mapping = mapping.where(F.col("neighbourhood") == name)
        texts = target_texts = materialize(
            _map_descriptions_to_neighbourhoods(listings, target_mapping)
        )
    return _build_neighbourhood_bags(texts).keywords(
        build_listing_vocabulary(listings, target_texts), k
    )


def extract_neighbourhood_keywords_by_polygon(
    listings: DataFrame, polygons: DataFrame, k: int = N_KEYWORDS
) -> DataFrame:
    """Extract neighbourhood keywords using a point-in-polygon join instead of a mapping table."""
    assignments = materialize(
        assign_neighbourhoods(listings, polygons).drop("n_matches").dropna()
    )
    texts = select_described_listings(listings).join(
        broadcast_if_small(assignments), "id"
    )
    return BagsOfWords(texts, "neighbourhood", "description").keywords(
        build_listing_vocabulary(listings), k
    )


def extract_neighbourhood_corpus_keywords(
    listings: DataFrame,
    mapping: DataFrame,
    name: str | None = None,
    k: int = N_KEYWORDS,
) -> DataFrame:
    """Return the top ``k`` terms of one or each neighbourhood, with neighbourhoods as documents."""
    bags = _build_neighbourhood_bags(
        _map_descriptions_to_neighbourhoods(listings, mapping)
    )
    keywords = bags.keywords(bags.vocabulary(), k)
    return keywords if name is None else keywords.where(F.col("neighbourhood") == name)


def extract_review_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms in each listing's reviews, deduplicating redelivered reviews."""
    comments = reviews.select("id", "listing_id", "comments").where(
        F.col("comments") != ""
    )
    # Range-partition so each task handles few listings and heavily reviewed listings span tasks.
    n_tasks = task_count(reviews, growth=_TERMS_PER_REVIEW)
    comments = comments.repartitionByRange(n_tasks, "listing_id", "id")
    bags = BagsOfWords(comments.distinct(), "listing_id", "comments")
    return bags.keywords(bags.vocabulary(), k)


def find_frequent_review_terms(
    reviews: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find review terms with a share of about ``min_share`` or more, without counting all terms."""
    comments = ensure_parallelism(
        reviews.select("comments").where(F.col("comments") != "")
    )
    terms = tfidf.token_rows(comments, "comments").where(F.col("term") != "")
    return frequent_values(terms, "term", min_share).withColumnRenamed(
        "total", "total_terms"
    )


def search(listings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return id, city, score and per-city rank of listings whose description has all ``terms``.

    Terms match whole tokens, and the score is the sum of their TF-IDF scores. Each description is
    reduced to a few counts map-side, so no tokens are shuffled.
    """
    if not terms:
        raise ValueError("a search needs at least one term")
    tokens = F.col("tokens")
    occurrences = {
        f"n_{i}": F.size(tokens) - F.size(F.array_remove(tokens, term))
        for i, term in enumerate(dict.fromkeys(terms))
    }
    has_all_terms = F.array_min(F.array(*occurrences)) > 0
    counts = materialize(
        select_described_listings(listings, "city")
        .withColumn("tokens", tokenize(F.col("description")))
        .withColumns(occurrences)
        .withColumn(
            "n_distinct", F.when(has_all_terms, F.size(F.array_distinct(tokens)))
        )
        .drop("description", "tokens")
    )
    idfs = [
        F.try_divide(F.count("*"), F.count_if(F.col(c) > 0)).alias(c)
        for c in occurrences
    ]
    score = sum(F.col(c) / F.col("n_distinct") * F.col("idf")[c] for c in occurrences)
    matches = counts.where(has_all_terms).withColumn(
        "idf", counts.agg(F.struct(*idfs)).scalar()
    )
    matches = matches.select("id", "city", score.alias("score"))
    # Round so that scores differing only by floating-point summation order are treated as ties.
    rounded = matches.withColumn("rounded", F.round("score", 9))
    ranked = rank_all(rounded, ["city"], [F.desc("rounded"), "id"])
    return ranked.select("id", "city", "score", F.col("rank").cast("int"))


def build_description_vectors(listings: DataFrame) -> DataFrame:
    """Return ``id`` and TF-IDF ``vector`` for each description with at least one term.

    The vectors can be compared with ``text_vectors.cosine``.
    """
    vocabulary = build_listing_vocabulary(listings)
    return text_vectors.build_tfidf_vectors(
        select_described_listings(listings), "id", "description", vocabulary
    )


def _map_descriptions_to_neighbourhoods(
    listings: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Join descriptions to neighbourhoods; ``times`` counts the mapping rows for each pair."""
    valid_mapping = mapping.where(F.col("neighbourhood") != "")
    assignments = valid_mapping.groupBy("id", "neighbourhood").agg(
        F.count("*").alias("times")
    )
    if not fits_broadcast(assignments):
        # The size estimate ignores filters, so get the actual size before ruling out a broadcast.
        assignments = materialize(assignments)
    return (
        select_described_listings(listings)
        .join(broadcast_if_small(assignments), "id")
        .drop("id")
    )


def _build_neighbourhood_bags(texts: DataFrame) -> BagsOfWords:
    return BagsOfWords(texts, "neighbourhood", "description", weight=F.col("times"))
