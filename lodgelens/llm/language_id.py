"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ~  P(text | language)  P(declared | language)  P(language | URL)

The text likelihood comes from a character n-gram model. The other two terms are estimated from the
crawl itself, by summing text-based probabilities (soft votes) over groups of pages, so a declared
language is weighted by its observed reliability. Priors are smoothed hierarchically: host towards
site, site towards domain suffix, and suffix towards the whole crawl.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.arrays import split_batches, chunk_texts
from lodgelens.llm.char_ngrams import CHUNK_BYTES, hash_ngrams
from lodgelens.llm.html_blocks import TextBlock, parse
from lodgelens.llm.probability import normalize, softmax, vector_sum
from lodgelens.llm.rows import sample_labelled_texts, null_to_empty
from lodgelens.llm.urls import host_of, site_of, suffix_of
from lodgelens.llm.workers import limit_arrow_batch_size
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import ensure_parallelism

NGRAM_ORDERS = (2, 3)
UNDETERMINED = "und"

# Together these cap the n-gram model, and therefore its broadcast, at 64 MiB.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

# Match the primary language subtag on the html element, falling back to a content-language pragma.
_SUBTAG_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANG_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_SUBTAG_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_SUBTAG_PATTERN}",
)

# Prior assumption: a page is ten times as likely to declare its true language as a given other one.
_OWN_DECLARATION, _OTHER_DECLARATION = 0.5, 0.05


@dataclass(frozen=True)
class NgramLanguageModel:
    """Log probabilities of hashed character n-gram buckets for each of the ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 20_000) -> Self:
        """Fit on the ``text`` of at most ``max_examples`` ids labelled with a ``lang``.

        Null languages are skipped. With no examples, the only language is ``UNDETERMINED``.
        """
        counts = materialize(
            limit_arrow_batch_size(
                ensure_parallelism(
                    sample_labelled_texts(docs, docs, "lang", max_examples)
                )
            )
            .mapInArrow(_count_ngrams, "lang string, bucket long, n long")
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
        )
        lang_rows = (
            counts.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
        languages = [row.lang for row in lang_rows] or [UNDETERMINED]
        counts_table = counts.toArrow()
        release(counts)

        count_matrix = np.zeros((len(languages), 2**BUCKET_BITS))
        lang_indices = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
        count_matrix[lang_indices, counts_table["bucket"].to_numpy()] = counts_table[
            "n"
        ].to_numpy()
        frequencies = count_matrix / np.maximum(
            count_matrix.sum(axis=1, keepdims=True), 1
        )
        # Interpolate with the cross-language mean to allow for loanwords. Unseen n-grams are neutral.
        smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9
        return cls(tuple(languages), np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, content: Column, is_html: Column) -> Column:
        """Return per-language log-likelihoods of plain text, or of a page's non-boilerplate text.

        Overlapping n-grams are highly correlated, so each sum is divided by the square root of the
        n-gram count. A page without text gets an array of zeros.
        """
        log_probs = self.log_probabilities

        @F.arrow_udf("array<double>")
        def score(pages: pa.Array, html_flags: pa.Array) -> pa.Array:
            sums = np.zeros((len(pages), len(log_probs)))
            ngram_counts = np.zeros(len(pages))
            for span in chunk_texts(pages, CHUNK_BYTES):
                pairs = zip(pages[span].to_pylist(), html_flags[span].to_pylist())
                texts = pa.array(
                    [
                        _extract_visible_text(page) if flag else page
                        for page, flag in pairs
                    ]
                )
                for text_indices, buckets in hash_ngrams(
                    texts, NGRAM_ORDERS, BUCKET_BITS
                ):
                    text_indices = text_indices.astype(np.intp)
                    buckets = buckets.astype(np.intp)
                    ngram_counts[span] += np.bincount(
                        text_indices, minlength=len(texts)
                    )
                    for lang_idx, lang_log_probs in enumerate(log_probs):
                        sums[span, lang_idx] += np.bincount(
                            text_indices, lang_log_probs[buckets], len(texts)
                        )
                sums[span][pc.binary_length(texts).to_numpy() == 0] = 0
            scaled_sums = sums / np.sqrt(np.maximum(ngram_counts, 1))[:, None]
            return pa.array(list(scaled_sums), pa.list_(pa.float64()))

        return score(content, is_html)


def identify_languages(
    pages: DataFrame,
    model: NgramLanguageModel,
    keys: Sequence[str] = ("page_id",),
    smoothing: float = 5.0,
) -> DataFrame:
    """Return each row's ``keys`` with its most likely ``lang``, ``confidence`` and evidence.

    Requires ``url`` and ``html`` columns. Null ``html`` falls back to the ``text`` column, if any.

    The evidence columns are ``text_lang`` (null without text), ``declared_lang`` (null if absent),
    ``suffix`` and ``host_lang``, the prediction from the URL alone. ``posteriors`` covers every
    language. ``smoothing`` is the weight of the parent group's prior, as a pseudo-count of pages.
    Each group's prior excludes the child group, so no page counts as evidence for itself.

    A row without content gets the prior for its URL, and a null or unparseable ``url`` gets the
    crawl-wide prior. Duplicate rows are all counted and returned. Other columns are ignored. Ties
    are broken alphabetically by language.
    """
    languages = model.languages
    html = null_to_empty("html")
    declared_langs = [
        F.nullif(F.regexp_extract(html, p, 1), F.lit(""))
        for p in _LANG_DECLARATION_PATTERNS
    ]
    plain_text = null_to_empty("text") if "text" in pages.columns else F.lit("")
    inputs = pages.select(
        F.struct(*keys).alias("key"), "url", "html", plain_text.alias("plain")
    )
    text_scores = model.log_likelihoods(
        F.coalesce("html", "plain"), F.col("html").isNotNull()
    )
    scored_pages = materialize(
        limit_arrow_batch_size(ensure_parallelism(inputs))
        .select(
            "key",
            host_of(F.col("url")).alias("host"),
            F.lower(F.coalesce(*declared_langs, F.lit(""))).alias("declared"),
            text_scores.alias("of_text"),
        )
        .withColumn("vote", softmax(F.col("of_text")))
        .withColumn("has_text", F.exists("of_text", lambda value: value != 0))
        .withColumn(
            "vote", F.transform("vote", lambda p: p * F.col("has_text").cast("int"))
        )
    )
    vote_sum = vector_sum(F.col("vote"), len(languages))
    global_votes = [total or 0.0 for total in scored_pages.agg(vote_sum).first()[0]]
    host_priors = materialize(
        _compute_host_priors(scored_pages, global_votes, smoothing)
    )
    declared_votes = materialize(
        scored_pages.groupBy("declared").agg(vote_sum.alias("declared_votes"))
    )

    lang_codes = F.lit(list(languages))

    def log_posterior(text_score: Column, lang_idx: Column) -> Column:
        is_declared = F.col("declared") == lang_codes[lang_idx]
        declaration_prior = F.when(is_declared, _OWN_DECLARATION).otherwise(
            _OTHER_DECLARATION
        )
        declared_count = F.greatest(
            F.col("declared_votes")[lang_idx] - F.col("vote")[lang_idx], F.lit(0.0)
        )
        lang_count = F.lit(global_votes)[lang_idx] - F.col("vote")[lang_idx]
        declaration_likelihood = (declared_count + smoothing * declaration_prior) / (
            lang_count + smoothing
        )
        return (
            text_score + F.log(declaration_likelihood) + F.log(F.col("prior")[lang_idx])
        )

    def argmax_language(score_col: str) -> Column:
        return F.element_at(
            lang_codes, F.array_position(score_col, F.array_max(score_col)).cast("int")
        )

    return (
        lookup_join(
            lookup_join(scored_pages, host_priors, ["host"]),
            declared_votes,
            ["declared"],
        )
        .withColumn(
            "prior", _update_prior(F.col("site_prior"), "host", "vote", smoothing)
        )
        .withColumn("scores", F.transform("of_text", log_posterior))
        .withColumn("posteriors", softmax(F.col("scores")))
        .select(
            "key.*",
            argmax_language("posteriors").alias("lang"),
            F.array_max("posteriors").alias("confidence"),
            F.when(F.col("has_text"), argmax_language("of_text")).alias("text_lang"),
            F.nullif("declared", F.lit("")).alias("declared_lang"),
            "suffix",
            argmax_language("prior").alias("host_lang"),
            F.map_from_arrays(lang_codes, "posteriors").alias("posteriors"),
        )
    )


def _compute_host_priors(
    scored_pages: DataFrame, global_votes: list[float], smoothing: float
) -> DataFrame:
    """Return each ``host`` with its votes, ``suffix`` and hierarchically smoothed ``site_prior``."""

    def sum_votes(df: DataFrame, level: str, votes_col: str) -> DataFrame:
        return df.groupBy(level).agg(
            vector_sum(F.col(votes_col), len(global_votes)).alias(f"{level}_votes")
        )

    host = F.col("host")
    hosts = materialize(
        sum_votes(scored_pages, "host", "vote").withColumns(
            {"site": site_of(host), "suffix": suffix_of(host)}
        )
    )
    priors = hosts
    for level in ("site", "suffix"):
        priors = lookup_join(priors, sum_votes(hosts, level, "host_votes"), [level])
    global_prior = normalize(F.lit([votes + 1 for votes in global_votes]))
    return (
        priors.withColumn(
            "suffix_prior",
            _update_prior(global_prior, "suffix", "site_votes", smoothing),
        )
        .withColumn(
            "site_prior",
            _update_prior(F.col("suffix_prior"), "site", "host_votes", smoothing),
        )
        .select("host", "suffix", "host_votes", "site_prior")
    )


def _update_prior(
    prior: Column, level: str, child_votes_col: str, smoothing: float
) -> Column:
    """Update ``prior`` with the level's votes, excluding the child's. An empty key adds no votes."""

    def pseudo_count(prior_prob: Column, lang_idx: Column) -> Column:
        other_votes = F.greatest(
            F.col(f"{level}_votes")[lang_idx] - F.col(child_votes_col)[lang_idx],
            F.lit(0.0),
        )
        return smoothing * prior_prob + F.when(
            F.col(level) != "", other_votes
        ).otherwise(0.0)

    return normalize(F.transform(prior, pseudo_count))


def _extract_visible_text(html: str) -> str:
    blocks = (item for item in parse(html) if isinstance(item, TextBlock))
    return " ".join(block.text for block in blocks if not block.holder.is_furniture)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and hash bucket within one partition."""
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for chunk in split_batches(batches, 4 * CHUNK_BYTES):
        for language in chunk["label"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["label"], language))
            for _, buckets in hash_ngrams(texts, NGRAM_ORDERS, BUCKET_BITS):
                counts[language.as_py()] += np.bincount(
                    buckets, minlength=2**BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )
