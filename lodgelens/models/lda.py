"""Latent Dirichlet allocation (LDA) using variational Bayes, vectorized within each task.

The updates follow Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation" (2010).
Each iteration samples the corpus with replacement, at a fraction of 1.0. Tasks run the E-step, and
Spark aggregates the topic-term sufficient statistics. Only those are collected to the driver.

Priors, convergence criterion and random sampling match ``pyspark.ml.clustering.LDA``, so the same
seed gives the same model. That class updates one document at a time, which is several times slower.

A document is a row with two arrays: its distinct ``terms`` (0-based indices) and their ``counts``.
"""

import struct
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.tasks import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document has converged once the mean absolute change in its topic parameters is at most this.
_TOLERANCE = 1e-3

# Spark's fitted models initialize every document with this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485

# A few documents need thousands of updates. Large batches hold enough of them to vectorize well.
_TERMS_PER_BATCH = 2**21
_TERMS_PER_TILE = 2**15

_EPSILON = 1e-100


class TopicModel(NamedTuple):
    """An LDA model: topic-term parameters (``masses``) and ``term_weights`` that scale counts."""

    masses: np.ndarray
    term_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        term_weights: np.ndarray,
        n_topics: int,
        iterations: int,
        learning_offset: float,
        learning_decay: float,
        seed: int,
    ) -> Self:
        """Fit the model. Each iteration rereads ``documents``, so materialize them first."""
        spark = documents.sparkSession
        rng = spark.sparkContext._jvm.java.util.Random(seed)
        masses = _sample_gamma(spark, [rng.nextLong()], n_topics * len(term_weights))
        masses = masses.reshape(n_topics, -1)
        rows = documents.select(
            "terms", "counts", F.monotonically_increasing_id().alias("row")
        )
        n_partitions = rows.rdd.getNumPartitions()
        samples, seeds = [], []
        for _ in range(iterations):
            sample = rows.select("row").sample(True, 1.0, rng.nextLong())
            if not sample.isEmpty():
                samples.append(sample)
                seeds.append(rng.nextLong())
        if not samples:
            return cls(masses, term_weights)

        corpus = materialize(
            _with_sample_counts(
                rows.withColumn("part", F.spark_partition_id()), samples
            )
        )
        for step, step_seed in enumerate(seeds):
            sampled = corpus.select(
                "terms", "counts", "part", F.col(f"draws_{step}").alias("draws")
            )
            initial_gamma = _sample_gamma(
                spark, range(step_seed, step_seed + n_partitions), n_topics
            )
            stats = cls(masses, term_weights)._given_by_terms(
                sampled.where("draws > 0"), initial_gamma
            )
            if stats.any():
                learning_rate = (learning_offset + (step + 1)) ** -learning_decay
                masses = (1 - learning_rate) * masses + learning_rate * (
                    stats + 1 / n_topics
                )
        release(corpus)
        return cls(masses, term_weights)

    def leading_terms(self, n_terms: int) -> list[list[int]]:
        """Return each topic's top term indices by weight, breaking ties by lowest index."""
        return np.argsort(-self.masses, axis=1, kind="stable")[:, :n_terms].tolist()

    def with_shares(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` and ``counts`` with topic ``shares``, all 0 if no term has weight."""
        (initial_gamma,) = _sample_gamma(
            documents.sparkSession, [_INFERENCE_SEED], len(self.masses)
        )
        passthrough_schema = documents.drop("terms", "counts").schema
        topics = _exp_dirichlet_expectation(self.masses)
        term_weights = self.term_weights

        def infer_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                gamma = _Documents(batch, term_weights).topic_masses(
                    topics, initial_gamma
                )
                shares = gamma / (gamma.sum(axis=1, keepdims=True) + _EPSILON)
                shares_array = pa.FixedSizeListArray.from_arrays(
                    shares.ravel(), len(initial_gamma)
                )
                shares_array = shares_array.cast(pa.list_(pa.float64()))
                yield batch.select(passthrough_schema.names).append_column(
                    "shares", shares_array
                )

        shares_field = StructField("shares", ArrayType(DoubleType()))
        return documents.mapInArrow(
            infer_topics, StructType([*passthrough_schema, shares_field])
        )

    def _given_by_terms(
        self, sampled: DataFrame, initial_gamma: np.ndarray
    ) -> np.ndarray:
        """Compute topic-term sufficient statistics. ``initial_gamma`` is indexed by ``part``."""
        spark = sampled.sparkSession
        topics = _exp_dirichlet_expectation(self.masses)
        broadcast_params = spark.sparkContext.broadcast(
            (topics, self.term_weights, initial_gamma)
        )
        topic_cols = [f"topic_{topic}" for topic in range(len(topics))]

        def accumulate_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            topics, term_weights, initial_gamma = broadcast_params.value
            sums = np.zeros(topics.shape)
            for batch in _coalesce_batches(batches):
                documents = _Documents(batch, term_weights)
                gamma = documents.topic_masses(
                    topics, initial_gamma[batch["part"].to_numpy()]
                )
                sums += documents.term_sums(topics, gamma, batch["draws"].to_numpy())
            terms = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [terms, *sums.take(terms, axis=1)], ["term", *topic_cols]
            )

        schema = ", ".join(["term long", *(f"{name} double" for name in topic_cols)])
        totals = (
            sampled.mapInArrow(accumulate_stats, schema)
            .groupBy("term")
            .sum(*topic_cols)
            .toArrow()
        )
        broadcast_params.destroy()
        terms, *columns = (column.to_numpy() for column in totals.columns)
        sums = np.zeros(topics.shape)
        sums[:, terms] = columns
        return sums * topics


def _with_sample_counts(rows: DataFrame, samples: list[DataFrame]) -> DataFrame:
    """Join each ``row`` to its count in each sample, repartitioning evenly across all cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = -(-task_count(rows, growth=2) // n_cores) * n_cores
    tagged = (
        sample.withColumn("step", F.lit(step)) for step, sample in enumerate(samples)
    )
    counts = (
        F.count_if(F.col("step") == i).alias(f"draws_{i}") for i in range(len(samples))
    )
    sampled = reduce(DataFrame.union, tagged).repartition(n_tasks, "row")
    sample_counts = sampled.groupBy("row").agg(*counts).hint("shuffle_hash")
    return rows.repartition(n_tasks, "row").join(sample_counts, "row").drop("row")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each holds about ``_TERMS_PER_BATCH`` terms."""
    buffer, n_terms = [], 0
    for batch in batches:
        buffer.append(batch)
        n_terms += len(batch["terms"].flatten()) + len(batch)
        if n_terms >= _TERMS_PER_BATCH:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_terms = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


class _Documents:
    """A batch of documents, stored as flat arrays of term indices and weighted counts."""

    def __init__(self, batch: pa.RecordBatch, term_weights: np.ndarray):
        self._sizes = pc.list_value_length(batch["terms"]).to_numpy().astype(np.intp)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._terms = batch["terms"].flatten().to_numpy().astype(np.intp)
        self._weights = batch["counts"].flatten().to_numpy() * term_weights[self._terms]

    def topic_masses(self, topics: np.ndarray, initial_gamma: np.ndarray) -> np.ndarray:
        """Return converged document-topic parameters (gamma), or zeros if no term has weight."""
        cumulative_nonzero = np.append(0, np.cumsum(self._weights != 0))
        has_weight = (
            cumulative_nonzero[self._starts + self._sizes]
            > cumulative_nonzero[self._starts]
        )
        gamma, rows = initial_gamma * has_weight[:, None], np.flatnonzero(has_weight)
        rows = rows[np.argsort(-self._sizes[rows])]
        term_topics = np.ascontiguousarray(topics.T)
        while len(rows):
            unconverged = [
                self._update(tile, term_topics, gamma) for tile in self._tiles(rows)
            ]
            rows = np.concatenate(unconverged)
        return gamma

    def term_sums(
        self, topics: np.ndarray, gamma: np.ndarray, sample_counts: np.ndarray
    ) -> np.ndarray:
        """Sum topic-term statistics weighted by ``sample_counts``, before scaling by ``topics``."""
        shares = np.zeros(gamma.shape)
        has_weight = gamma.any(axis=1)
        shares[has_weight] = _exp_dirichlet_expectation(gamma[has_weight])
        likelihoods = np.full(len(self._terms), _EPSILON)
        for topic, share in zip(topics, shares.T):
            likelihoods += topic.take(self._terms) * share.repeat(self._sizes)
        ratios = self._weights * sample_counts.repeat(self._sizes) / likelihoods
        stats = (ratios * share.repeat(self._sizes) for share in shares.T)
        return np.array(
            [np.bincount(self._terms, values, topics.shape[1]) for values in stats]
        )

    def _tiles(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split ``rows``, sorted longest first, into small tiles that need little padding."""
        while len(rows):
            width = self._sizes[rows[0]]
            max_rows = _TERMS_PER_TILE // width
            n_rows = max(
                np.count_nonzero(3 * self._sizes[rows[:max_rows]] > 2 * width),
                max_rows // 8,
                1,
            )
            yield rows[:n_rows]
            rows = rows[n_rows:]

    def _update(
        self, rows: np.ndarray, term_topics: np.ndarray, gamma: np.ndarray
    ) -> np.ndarray:
        """Update ``gamma`` in place until a third of ``rows`` converge, and return the rest."""
        sizes = self._sizes[rows, None]
        columns = np.arange(sizes.max())
        indices = self._starts[rows, None] + np.minimum(columns, sizes - 1)
        weights = (self._weights.take(indices) * (columns < sizes))[:, None]
        topics = np.ascontiguousarray(
            term_topics.take(self._terms.take(indices), axis=0).mT
        )
        n_topics = term_topics.shape[1]
        mean_weights = np.full(n_topics, 1 / n_topics)
        current = gamma[rows]
        active = np.ones(len(rows), bool)
        while 3 * np.count_nonzero(active) > 2 * len(rows):
            shares = _exp_dirichlet_expectation(current)
            previous = current
            ratios = shares[:, None] @ topics
            ratios += _EPSILON
            np.divide(weights, ratios, out=ratios)
            current = shares * (topics @ ratios.mT)[:, :, 0] + 1 / n_topics
            converged = np.flatnonzero(
                active & ~(np.abs(current - previous) @ mean_weights > _TOLERANCE)
            )
            gamma[rows[converged]], active[converged] = current[converged], False
        gamma[rows[active]] = current[active]
        return rows[active]


def _exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute exp(E[log X]) for X ~ Dirichlet(row), for each row of ``alpha``."""
    values = _digamma(np.append(alpha, alpha @ np.ones(alpha.shape[1])))
    return np.exp(
        values[: alpha.size].reshape(alpha.shape) - values[alpha.size :, None]
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma by its asymptotic series, using the recurrence to shift x above 5."""
    small_indices = np.flatnonzero(x <= 5)
    steps = x[small_indices] + np.arange(5.0)[:, None]
    step_mask, shifted = steps <= 5, x.copy()
    shifted[small_indices] += step_mask.sum(axis=0, dtype=np.uint8)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    values = inverse_squared * (3617 / 8160)
    for coefficient in (
        -1 / 12,
        691 / 32760,
        -1 / 132,
        1 / 240,
        -1 / 252,
        1 / 120,
        -1 / 12,
    ):
        values += coefficient
        values *= inverse_squared
    values += np.log(shifted) - inverse / 2
    values[small_indices] -= (step_mask / steps).sum(axis=0)
    # Match Spark's digamma, which is up to 3e-9 too low. That can affect a share's sixth digit.
    spark_x_squared = np.square(np.maximum(x, x - np.floor(x) + 49))
    return values - (1 / 60) / (spark_x_squared * spark_x_squared)


def _sample_gamma(spark: SparkSession, seeds: Iterable[int], size: int) -> np.ndarray:
    """Draw ``size`` gamma-distributed samples per seed, with mean 1 and standard deviation 0.1."""
    gateway = spark.sparkContext._gateway
    rng_cls = gateway.jvm.org.apache.commons.math3.random.MersenneTwister
    distributions = gateway.jvm.breeze.stats.distributions
    gamma_cls = distributions.Gamma
    basis_cls = distributions.RandBasis
    key = gateway.new_array(gateway.jvm.int, 2)
    samples = []
    for seed in seeds:
        # Py4J would pass a small seed as an int, which gives a different sequence than a long.
        key[0], key[1] = struct.unpack(">ii", (seed % 2**64).to_bytes(8))
        samples.append(
            gamma_cls(100.0, 0.01, basis_cls(rng_cls(key)))
            .sample(size)
            .mkString(" ")
            .split()
        )
    return np.array(samples, float)
