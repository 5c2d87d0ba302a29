"""Score toxicity with a linear model over character n-grams scaled by naive Bayes ratios.

Each feature is an n-gram's presence indicator times its log-count ratio, which compares its document
frequency in toxic and clean texts. Logistic regression is fitted on these features (Wang and Manning,
"Baselines and Bigrams", 2012). Features are not length-normalized, so a long clean text cannot
dilute an abusive passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lodgelens.llm.arrays import split_batches, chunk_texts, to_list_array
from lodgelens.llm.char_ngrams import CHUNK_BYTES, get_distinct_ngrams
from lodgelens.llm.rows import sample_labelled_texts, null_to_empty
from lodgelens.llm.workers import limit_arrow_batch_size
from lodgelens.runtime.scratch import materialize, release

NGRAM_ORDERS = (4, 5, 6, 7, 8)
BUCKET_BITS = 22
_BUCKETS_PER_ROW = 2**16

# Critical value of the G-test for independence of an n-gram and the label, at p = 0.0001.
_MIN_G_STATISTIC = 15.14

# Training makes many short passes over the examples, which is fastest with few tasks.
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted n-gram ``buckets``, their log-odds ``weights`` and a ``bias``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 8192,
        penalty: float = 2.0,
    ) -> Self:
        """Train on the ``text`` of the ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

        At most ``max_examples`` labelled ids are sampled by hash. Of the n-grams that differ
        significantly between the classes, the top ``max_features`` by G statistic are selected.
        ``penalty`` is the L2 regularization strength, in units of one example's loss. Toxic examples
        are weighted by the square root of the clean-to-toxic ratio.

        Null labels are dropped, and an id with conflicting labels is toxic. If a class is missing
        or no n-gram is significant, every text is scored with the smoothed toxic class prior.
        """
        binary_labels = labels.withColumn(
            "toxic", (F.col("toxic").cast("int") != 0).cast("int")
        )
        sample = sample_labelled_texts(docs, binary_labels, "toxic", max_examples)
        examples = materialize(
            sample.repartition(-(-max_examples // _EXAMPLES_PER_TASK))
        )
        class_counts = dict(examples.groupBy("label").count().collect())
        n_clean = class_counts.get(0, 0)
        n_toxic = class_counts.get(1, 0)

        buckets, ratios = _log_count_ratios(examples, n_clean, n_toxic, max_features)
        if len(buckets):
            class_weight = F.when(
                F.col("label") == 1, (n_clean / n_toxic) ** 0.5
            ).otherwise(1.0)
            features = _build_features(examples, buckets, ratios, n_clean + n_toxic)
            regression = LogisticRegression(
                regParam=penalty / (n_clean + n_toxic),
                weightCol="weight",
                standardization=False,
                maxIter=60,
            ).fit(features.withColumn("weight", class_weight))
            model = cls(
                buckets,
                regression.coefficients.toArray() * ratios,
                regression.intercept,
            )
        else:
            model = cls(buckets, ratios, float(np.log((n_toxic + 0.5) / (n_clean + 1))))
        release(examples)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability that a document is toxic, based on its full ``text``.

        Null text is treated as empty. Rows are scored independently without a shuffle, so all rows
        and other columns are preserved. An existing ``toxicity`` column is replaced.
        """
        buckets = self.buckets
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mask = _bucket_mask(buckets)
            for texts in batches:
                log_odds = np.full(len(texts), bias)
                for span in chunk_texts(texts, CHUNK_BYTES):
                    text_indices, matched_buckets = get_distinct_ngrams(
                        texts[span], NGRAM_ORDERS, BUCKET_BITS, mask
                    )
                    np.add.at(
                        log_odds[span],
                        text_indices,
                        weights[np.searchsorted(buckets, matched_buckets)],
                    )
                yield pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

        return limit_arrow_batch_size(docs).withColumn(
            "toxicity", predict_proba(null_to_empty("text"))
        )

    def reject(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic documents, returning the rows that score below ``threshold`` unchanged."""
        scored = self.score(docs.select(F.struct("*").alias("doc"), "text"))
        return scored.where(F.col("toxicity") < threshold).select("doc.*")


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets, sorted by bucket id, and their log-count ratios."""
    if not (n_clean and n_toxic):
        return np.empty(0, np.int64), np.empty(0)
    bucket_counts = (
        limit_arrow_batch_size(examples)
        .mapInArrow(_count_ngrams, "first_bucket long, counts binary")
        .groupBy("first_bucket")
        .applyInArrow(_merge_counts, "bucket long, clean long, toxic long")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    # Smooth with one pseudo-count, split between the classes in proportion to their sizes.
    prior = n_toxic / (n_clean + n_toxic)
    ratio = F.log((toxic + prior) / n_toxic) - F.log((clean + 1 - prior) / n_clean)
    g_statistic = _g_statistic_term(clean, toxic, prior) + _g_statistic_term(
        n_clean - clean, n_toxic - toxic, prior
    )
    top_features = (
        bucket_counts.select(
            "bucket", ratio.alias("ratio"), g_statistic.alias("evidence")
        )
        .where(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _g_statistic_term(clean: Column, toxic: Column, prior: float) -> Column:
    """Return one row's contribution to the G statistic of a 2x2 contingency table."""
    terms = [
        F.when(
            count > 0, 2 * count * F.log(count / ((clean + toxic) * class_prior))
        ).otherwise(0.0)
        for count, class_prior in ((clean, 1 - prior), (toxic, prior))
    ]
    return terms[0] + terms[1]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's clean and toxic document frequencies within one partition."""
    counts = np.zeros((2**BUCKET_BITS, 2), np.int32)
    for chunk in split_batches(batches, CHUNK_BYTES):
        text_indices, buckets = get_distinct_ngrams(
            chunk["text"], NGRAM_ORDERS, BUCKET_BITS
        )
        np.add.at(
            counts.ravel(),
            2 * buckets + chunk["label"].to_numpy()[text_indices],
            np.int32(1),
        )
    for first_bucket in range(0, len(counts), _BUCKETS_PER_ROW):
        packed = counts[first_bucket : first_bucket + _BUCKETS_PER_ROW].tobytes()
        yield pa.record_batch({"first_bucket": [first_bucket], "counts": [packed]})


def _merge_counts(rows: pa.Table) -> pa.Table:
    """Sum the per-partition counts for one bucket range, omitting empty buckets."""
    counts = np.zeros((_BUCKETS_PER_ROW, 2), np.int64)
    for packed in rows["counts"]:
        counts += np.frombuffer(packed.as_buffer(), np.int32).reshape(counts.shape)
    nonzero = np.flatnonzero(counts.any(axis=1))
    buckets = rows["first_bucket"][0].as_py() + nonzero
    return pa.table(
        {"bucket": buckets, "clean": counts[nonzero, 0], "toxic": counts[nonzero, 1]}
    )


def _build_features(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray, n_rows: int
) -> DataFrame:
    """Return each example's ``label`` and a sparse ``features`` vector of its buckets' ratios."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = _bucket_mask(buckets)
        for chunk in split_batches(batches, CHUNK_BYTES):
            text_indices, matched_buckets = get_distinct_ngrams(
                chunk["text"], NGRAM_ORDERS, BUCKET_BITS, mask
            )
            feature_indices = np.searchsorted(buckets, matched_buckets).astype(np.int32)
            sizes = np.bincount(text_indices, minlength=len(chunk))
            sparse_vectors = pa.StructArray.from_arrays(
                [
                    np.zeros(len(chunk), np.int8),
                    np.full(len(chunk), len(buckets), np.int32),
                    to_list_array(feature_indices, sizes),
                    to_list_array(ratios[feature_indices], sizes),
                ],
                VectorUDT.sqlType().names,
            ).cast(to_arrow_type(VectorUDT.sqlType()))
            yield pa.record_batch({"label": chunk["label"], "features": sparse_vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.coalesce(-(-n_rows // _EXAMPLES_PER_TASK)).mapInArrow(
        vectorize, schema
    )


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(2**BUCKET_BITS, bool)
    mask[buckets] = True
    return mask
