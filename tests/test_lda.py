"""Compare the topic model with Spark ML's LDA implementation."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector

from lodgelens.models.lda import TopicModel
from lodgelens.runtime.scratch import materialize
from tests.comparison import create_df

N_TERMS = 40


@pytest.mark.parametrize("n_documents", [1, 2, 150])
def test_topic_model_matches_spark_lda_with_same_seed(spark, n_documents):
    rng = Random(n_documents)
    weights = np.array([0.0, *(rng.uniform(0.2, 3) for _ in range(N_TERMS - 1))])
    documents = [
        Counter(
            rng.randrange(16) + 12 * (doc_id % 3) for _ in range(rng.choice([2, 9, 90]))
        )
        for doc_id in range(n_documents)
    ]
    documents[1:3] = [Counter(), Counter({0: 4})][: n_documents - 1]
    rows = [
        (
            doc_id,
            list(counts),
            [*map(float, counts.values())],
            (weights * [counts[t] for t in range(N_TERMS)]),
        )
        for doc_id, counts in enumerate(documents)
    ]
    schema = "id long, terms array<int>, counts array<double>, features array<double>"
    corpus = materialize(
        create_df(spark, [(*row[:3], row[3].tolist()) for row in rows], schema)
    )
    vectors = corpus.select("id", array_to_vector("features").alias("features"))
    spark_model = LDA(
        k=3,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=0.01,
        learningDecay=0.2,
        optimizeDocConcentration=False,
        seed=5,
    ).fit(vectors)

    model = TopicModel.fit(
        corpus, weights, 3, 6, learning_offset=0.01, learning_decay=0.2, seed=5
    )
    assert model.masses.T == pytest.approx(
        spark_model.topicsMatrix().toArray(), rel=1e-8
    )
    expected_topics = spark_model.describeTopics(4).orderBy("topic").collect()
    assert model.leading_terms(4) == [row.termIndices for row in expected_topics]
    topic_distributions = {
        row.id: row.shares for row in model.with_shares(corpus).collect()
    }
    assert topic_distributions == {
        row.id: pytest.approx(list(row.topicDistribution), rel=1e-8)
        for row in spark_model.transform(vectors).collect()
    }
