"""Integration tests that run the corpus pipeline stages in sequence."""

from random import Random

import pytest

import corpus_pipeline
from lodgelens.llm import queries
from lodgelens.runtime.scratch import materialize
from tests.comparison import create_df
from tests.llm.samples import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, doc int"


def run_all_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes or name == "packing"
        results[name] = docs.collect()
    return results


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    rng = Random(1)
    labelled_df = queries.read_table(spark, data_dir, "documents").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic_df = labelled_df.where("toxic = 1 AND quality = 1 AND lang = 'en'")
    toxic_text = toxic_df.orderBy("n_chars").tail(1)[0].text
    original = generate_text(rng, 200)
    boilerplate = "A notice that many documents have"
    texts = {
        0: f"{toxic_text}\n{boilerplate}",
        1: original,
        2: f"{original} ly",
        3: None,
        4: "",
        None: "ly",
    }
    texts |= {n: f"{generate_text(rng, 50)}\n{boilerplate}" for n in range(5, 60)} | {
        60: "ing " * 100_000
    }
    texts[61] = original
    rows = [(doc_id, text, None, None, None, 1, 2) for doc_id, text in texts.items()]
    results = run_all_stages(
        spark, create_df(spark, [*rows, rows[1]], SCHEMA), data_dir
    )
    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }

    assert set(ids["toxicity"]) == texts.keys() - {0}
    assert set(ids["line_dedup"]) == texts.keys() - {0, 61}
    assert [row.doc_id for row in results["line_dedup"] if boilerplate in row.text] == [
        5
    ]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert set(ids["near_duplicates"]) == texts.keys() - {0, 2, 61}
    assert ids["near_duplicates"].count(1) == 1
    assert set(ids["packing"]) == set(ids["mixing"]) < set(ids["near_duplicates"])
    assert len(set(ids["mixing"])) == len(ids["mixing"]) > 20


def test_mixing_keeps_all_documents_when_corpus_matches_target_weights(
    spark, data_dir, monkeypatch
):
    docs = queries.read_table(spark, data_dir, "documents")
    classifier = queries.train_domain_classifier(spark, data_dir)
    rows = classifier.classify(docs).collect()
    tokens_by_language = {
        lang: sum(row.n_rows * row.n_tokens * row.posteriors[i] for row in rows)
        for i, lang in enumerate(classifier.domains)
    }
    monkeypatch.setattr(queries, "LANGUAGE_WEIGHTS", tokens_by_language)
    assert corpus_pipeline.mix_languages(spark, docs, data_dir).count() == docs.count()


def test_all_stages_handle_empty_input(spark, data_dir):
    assert not any(
        run_all_stages(spark, create_df(spark, [], SCHEMA), data_dir).values()
    )


def test_full_pipeline_packs_most_documents_with_low_padding(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).toPandas()
    n_documents = queries.read_table(spark, data_dir, "documents").count()
    assert 0.55 < pieces.doc_id.nunique() / n_documents < 0.8
    assert pieces.length.sum() / pieces.sequence_id.nunique() == pytest.approx(
        2048, rel=0.03
    )
