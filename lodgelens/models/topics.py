"""Topic modelling of listing descriptions with latent Dirichlet allocation.

Every term of every description is used. Terms are hashed into a fixed number of buckets, which
keeps the model size independent of the vocabulary, and are weighted by inverse document frequency.
"""

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.keywords import (
    select_described_listings,
    build_listing_vocabulary,
)
from lodgelens.functions.text import tokenize
from lodgelens.models.lda import TopicModel
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize

N_BUCKETS = 2**15


def neighbourhood_topics(
    listings: DataFrame,
    mapping: DataFrame,
    n_topics: int = 8,
    n_terms: int = 10,
    iterations: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return each ``topic`` and its top ``terms`` for every neighbourhood with descriptions.

    ``weight`` is the topic's mean share over the neighbourhood's ``n_listings`` with a description,
    so a neighbourhood's weights sum to 1. A description without terms gets a uniform distribution.
    """
    # HashingTF and the SQL ``hash`` function give the same hashes for numbers, but not for strings.
    words = F.array_remove(tokenize(F.col("description")), "")
    tokens = F.transform(words, lambda word: F.xxhash64(word))
    hashing_tf = HashingTF(numFeatures=N_BUCKETS, inputCol="tokens", outputCol="counts")
    term_counts = hashing_tf.transform(
        select_described_listings(listings).withColumn("tokens", tokens)
    )
    term_counts = materialize(term_counts.select("id", "counts"))
    # Add an empty document so that a term found in every description still has a non-zero IDF.
    empty_doc = term_counts.sparkSession.range(1).withColumn(
        "tokens", F.array().cast("array<long>")
    )
    corpus = term_counts.union(hashing_tf.transform(empty_doc).select("id", "counts"))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(corpus)

    # Online variational Bayes, with each mini-batch about as large as the corpus.
    model = TopicModel.fit(
        _unpack_sparse_counts(corpus),
        idf_model.idf.toArray(),
        n_topics,
        iterations,
        learning_offset=0.01,
        learning_decay=0.2,
        seed=seed,
    )

    neighbourhoods = (
        mapping.select("id", "neighbourhood")
        .where(F.col("neighbourhood") != "")
        .distinct()
    )
    share = F.when(F.col("share") > 0, F.col("share")).otherwise(1 / n_topics)
    weights = (
        model.with_shares(_unpack_sparse_counts(term_counts).join(neighbourhoods, "id"))
        .select("neighbourhood", F.posexplode_outer("shares").alias("topic", "share"))
        .groupBy("neighbourhood", "topic")
        .agg(F.count("*").alias("n_listings"), F.avg(share).alias("weight"))
    )
    buckets = F.array(*map(F.lit, model.leading_terms(n_terms)))
    topics = term_counts.sparkSession.range(1).select(
        F.posexplode(buckets).alias("topic", "buckets")
    )
    terms = _top_topic_terms(topics, listings)
    return weights.join(F.broadcast(terms), "topic").select(
        "neighbourhood", "topic", "terms", "n_listings", "weight"
    )


def _unpack_sparse_counts(df: DataFrame) -> DataFrame:
    """Split the sparse ``counts`` vectors into ``terms`` and ``counts`` arrays."""
    vector = F.unwrap_udt("counts")
    return df.select(
        "id", vector["indices"].alias("terms"), vector["values"].alias("counts")
    )


def _top_topic_terms(topics: DataFrame, listings: DataFrame) -> DataFrame:
    """Map each ``topic``'s top hash buckets to ``terms``, using each bucket's most common term."""
    bucket = F.pmod(F.hash(F.xxhash64("term")), N_BUCKETS)
    vocabulary = build_listing_vocabulary(listings).terms.withColumn("bucket", bucket)
    bucket_terms = top_k(vocabulary, ["bucket"], [F.desc("df"), "term"], 1)
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return (
        topics.select("topic", F.posexplode("buckets").alias("place", "bucket"))
        .join(bucket_terms, "bucket", "left")
        .groupBy("topic")
        .agg(F.array_compact(sorted_terms).alias("terms"))
    )
