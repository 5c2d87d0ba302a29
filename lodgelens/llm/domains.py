"""DataFrame-based naive Bayes classifier that computes domain posteriors for documents."""

from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.probability import softmax
from lodgelens.llm.rows import (
    ROW_KEY_COLUMNS,
    sample_labelled_texts,
    null_to_empty,
    build_row_key,
)
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import ensure_parallelism

# Together, these limits cap the size of the broadcast model at 32 MiB.
N_BUCKETS = 2**16
MAX_DOMAINS = 64


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model: ``domains``, their log priors, and ``log_likelihoods`` per word ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> Self:
        """Fit on the word counts of the ``docs`` whose ``doc_id`` has a ``domain`` in ``labels``.

        At most ``max_examples`` labelled ids are sampled by hash. Null domains are skipped.
        With no training examples, the model has a single domain whose name is the empty string.
        """
        doc_labels = labels.select("doc_id", F.col("domain").cast("string"))
        examples = ensure_parallelism(
            sample_labelled_texts(docs, doc_labels, "domain", max_examples)
        )
        counts = materialize(
            _words(examples, "label")
            .groupBy("label", "bucket")
            .agg(
                F.count("bucket").alias("n_words"),
                F.count_if("is_first").alias("n_texts"),
            )
        )
        by_domain = counts.groupBy("label").agg(F.sum("n_words"), F.sum("n_texts"))
        totals = by_domain.orderBy("label").take(MAX_DOMAINS + 1) or [("", 0, 1)]
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

        # Smooth counts towards each word's overall frequency so that no domain is favoured.
        n_words = max(sum(n_domain_words for _, n_domain_words, _ in totals), 1)
        smoothing = n_words / len(totals) / 10
        pseudocount = F.sum("n_words") / n_words * smoothing

        def log_likelihood(domain: str, n_domain_words: int) -> Column:
            bucket_count = F.sum(
                F.when(F.col("label") == domain, F.col("n_words")).otherwise(0)
            )
            return F.log((bucket_count + pseudocount) / (n_domain_words + smoothing))

        likelihoods = materialize(
            counts.where(F.col("bucket").isNotNull())
            .groupBy("bucket")
            .agg(
                F.array(*(log_likelihood(d, n) for d, n, _ in totals)).alias(
                    "log_likelihoods"
                )
            )
        )
        release(counts)
        domains, _, n_texts = zip(*totals)
        return cls(domains, tuple(log(n / sum(n_texts)) for n in n_texts), likelihoods)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors``, grouped by ``ROW_KEY_COLUMNS``.

        Tokens are whitespace-separated words, and texts are not truncated. Tokens are far from
        independent, so the summed log-likelihood is divided by the square root of the token count.
        Otherwise, even a bilingual text would be assigned to one language with certainty. A text
        with no known words falls back to the prior.
        """
        texts = ensure_parallelism(docs.select(*build_row_key(), null_to_empty("text")))
        domain_indices = range(len(self.domains))
        sums = [
            F.coalesce(F.sum(F.col("log_likelihoods")[i]), F.lit(0.0))
            for i in domain_indices
        ]
        n_rows = F.count_if("is_first")
        damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        scores = [
            F.col("evidence")[i] / damping + self.log_priors[i] for i in domain_indices
        ]
        return (
            _words(texts, *ROW_KEY_COLUMNS)
            .join(F.broadcast(self.likelihoods), "bucket", "left")
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(
                n_rows.alias("n_rows"),
                (F.count("bucket") / n_rows).cast("long").alias("n_tokens"),
                F.array(*sums).alias("evidence"),
            )
            .withColumn("scores", F.array(*scores))
            .select(
                *ROW_KEY_COLUMNS,
                "n_rows",
                "n_tokens",
                softmax(F.col("scores")).alias("posteriors"),
            )
        )


def _words(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Explode texts into one row per word, with its hash ``bucket``.

    Each text has exactly one ``is_first`` row. The bucket is null for empty tokens, such as the one
    an empty text produces.
    """
    tokens = texts.select(
        *key_cols, F.posexplode(F.split("text", r"\s+")).alias("at", "word")
    )
    bucket = F.when(F.col("word") != "", F.xxhash64("word").bitwiseAND(N_BUCKETS - 1))
    return tokens.select(
        *key_cols, (F.col("at") == 0).alias("is_first"), bucket.alias("bucket")
    )
