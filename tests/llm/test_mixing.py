"""Tests for domain posteriors and sampling rates that match target mixture weights."""

from random import Random

import numpy as np
import pytest

from lodgelens.llm import queries
from lodgelens.llm.domains import DomainClassifier
from lodgelens.llm.mixing import Mixture
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import assert_runs_in_the_jvm, documents, generate_text

LANGUAGES = ("de", "en", "fr")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 300, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(150)
    ]
    rows += [(150, None, "en"), (151, "x", None), (None, "x", "xx")]
    labelled_df = create_df(spark, rows, "doc_id long, text string, domain string")
    return DomainClassifier.fit(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where IDs below 1500 are monolingual (mostly English), the rest bilingual."""
    rng = Random(2)
    pairs = [[lang, lang] for lang in ["en"] * 1100 + ["de"] * 300 + ["fr"] * 100]
    pairs += [rng.sample(LANGUAGES, 2) for _ in range(1500)]
    texts = [" ".join(generate_text(rng, 10, lang) for lang in pair) for pair in pairs]
    return documents(spark, enumerate(texts))


def mixture_to_arrays(mixture):
    rows = mixture.plan().orderBy("doc_id").collect()
    posteriors = np.array(
        [[row.posteriors[lang] for lang in LANGUAGES] for row in rows]
    )
    return (
        posteriors,
        *np.array([(row.n_tokens, row.rate, row.copies) for row in rows]).T,
    )


def test_expected_tokens_match_targets(classifier, corpus):
    mixture = Mixture.fit(corpus, classifier, {"de": 3, "en": 2, "fr": 5, "unknown": 9})
    posteriors, n_tokens, rates, copies = mixture_to_arrays(mixture)
    assert (
        posteriors[:1500].argmax(axis=1).tolist() == [1] * 1100 + [0] * 300 + [2] * 100
    )
    assert np.median(posteriors[1500:].max(axis=1)) < 0.8
    targets = 60_000 * np.array([0.3, 0.2, 0.5])
    assert (rates * n_tokens) @ posteriors == pytest.approx(targets, rel=2e-3)
    assert (copies * n_tokens) @ posteriors == pytest.approx(targets, rel=0.06)
    assert rates.min() >= 0 and np.abs(copies - rates).max() < 1
    expected_counts = [(doc_id, int(n)) for doc_id, n in enumerate(copies) if n]
    assert_same_rows(mixture.sample().groupBy("doc_id").count(), expected_counts)
    assert_runs_in_the_jvm(classifier.classify(corpus))


def test_infeasible_targets_use_least_squares_rates(classifier, corpus):
    mixture = Mixture.fit(corpus, classifier, {"de": 1, "en": 0, "fr": 3}, max_rate=1.5)
    posteriors, n_tokens, rates, _ = mixture_to_arrays(mixture)
    supply = n_tokens @ posteriors
    targets = np.array(mixture.target_tokens)

    # Compute the same minimum independently with coordinate descent.
    ref_rates = np.zeros(len(rates))
    tokens = posteriors * n_tokens[:, None]
    residual = targets.copy()
    for _ in range(60):
        for i, row in enumerate(tokens):
            new_rate = min(
                max(
                    ref_rates[i] + row @ (residual / supply) / (row @ (row / supply)), 0
                ),
                1.5,
            )
            residual -= (new_rate - ref_rates[i]) * row
            ref_rates[i] = new_rate
    assert (rates.min(), rates.max()) == (0, 1.5)
    assert ((targets - rates @ tokens) ** 2 / supply).sum() <= 1.002 * (
        residual**2 / supply
    ).sum()


@pytest.mark.parametrize(
    ("held", "kept"),
    [
        ((20, 40, 20), (20, 40, 20)),
        ((20, 55, 5), (5, 10, 5)),
        ((20, 60, 0), (20, 40, 0)),
    ],
)
def test_scarcest_domain_determines_token_budget(spark, classifier, caplog, held, kept):
    rng = Random(3)
    texts = [
        generate_text(rng, 400, lang)
        for lang, n in zip(LANGUAGES, held)
        for _ in range(n)
    ]
    docs = documents(spark, enumerate(texts))
    weights = {"de": 1, "en": 2, "fr": 1}
    mixture = Mixture.fit(docs, classifier, weights, budget=None, max_rate=1.0)
    assert mixture.expected_tokens == pytest.approx(
        [400 * n for n in kept], rel=1e-3, abs=1
    )
    assert list(mixture.misses) == ["fr"] * (0 in held)
    assert ("fr misses its target" in caplog.text) == (0 in held)


def test_reports_missed_target(classifier, corpus, caplog):
    mixture = Mixture.fit(corpus, classifier, {"de": 1, "en": 1, "fr": 8}, max_rate=1.0)
    assert "fr misses its target" in caplog.text
    assert mixture.misses["fr"] == (mixture.expected_tokens[2], pytest.approx(48_000))


def test_mixing_plan_matches_language_weights(spark, data_dir):
    plan = queries.mixing_plan(spark, data_dir).toPandas()
    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        share = (
            plan.rate * plan.n_tokens * plan[f"p_{lang}"]
        ).sum() / plan.n_tokens.sum()
        assert share == pytest.approx(weight, rel=1e-3)


def test_handles_edge_case_rows_and_column_name_collisions(spark, classifier):
    rows = [(None, None), (1, ""), (2, " th  ing "), (2, " th  ing "), (2, "eau")]
    rows += [(3, "th " * 200_000)]
    docs = documents(spark, rows).selectExpr(
        "*", "'kept' AS rate", "1 AS copies", "2 AS doc"
    )
    mixture = Mixture.fit(docs, classifier, {})
    assert sum(mixture.expected_tokens) == pytest.approx(200_005)
    assert_same_rows(mixture.sample(), docs.collect())
    assert_same_rows(
        mixture.plan().select("doc_id", "n_tokens", "rate"),
        [
            (None, 0, 1.0),
            (1, 0, 1.0),
            (2, 2, 1.0),
            (2, 2, 1.0),
            (2, 1, 1.0),
            (3, 200_000, 1.0),
        ],
    )


def test_empty_tables(spark, classifier):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    assert Mixture.fit(empty_df, classifier, {"en": 1}).sample().isEmpty()
    untrained = DomainClassifier.fit(empty_df, empty_df.toDF("doc_id", "domain"))
    assert_same_rows(
        Mixture.fit(single_doc_df, untrained, {"en": 1}).sample(), [(1, "a b")]
    )
