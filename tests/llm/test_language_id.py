"""Tests for language identification from text, HTML markup and URL."""

from random import Random

import pytest

from lodgelens.llm import queries
from lodgelens.llm.language_id import (
    UNDETERMINED,
    NgramLanguageModel,
    identify_languages,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import SYLLABLES, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (i, generate_text(rng, 200, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    return NgramLanguageModel.fit(
        create_df(spark, [*rows, (98, None, "en"), (99, "x", None)], LABELLED_SCHEMA)
    )


def predict_languages(spark, model, pages):
    df = create_df(spark, [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA)
    return identify_languages(df, model).orderBy("page_id").collect()


def page(rng, lang, declared_lang=None, n_words=60):
    lang_attr = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{lang_attr}><p>{generate_text(rng, n_words, lang)}"


def test_query_is_accurate_for_combined_and_text_only_predictions(spark, data_dir):
    predictions = queries.corpus_languages(spark, data_dir).toPandas()
    pages = (
        queries.read_table(spark, data_dir, "pages").select("page_id", "url").toPandas()
    )
    assert (
        len(predictions)
        == len(pages) + queries.read_table(spark, data_dir, "documents").count()
    )
    joined = pages.merge(predictions, on="page_id")
    true_lang = joined.url.str.extract(r"/([a-z]{2})/")[0]
    assert (
        (joined.lang == true_lang).mean()
        >= (joined.text_lang == true_lang).mean()
        >= 0.97
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    held_out = docs.where("doc_id % 2 = 1").selectExpr(
        "lang AS truth", "text", "source AS url", "string(NULL) AS html"
    )
    predictions = identify_languages(
        held_out, NgramLanguageModel.fit(docs.where("doc_id % 2 = 0")), ["truth"]
    )
    assert predictions.selectExpr("avg(int(lang = truth))").first()[0] >= 0.97


def test_priors_fall_back_from_host_to_site_to_suffix_to_crawl(spark, model):
    # Synthetic hosts under reserved TLDs.
    rng = Random(2)
    crawl = [(f"http://s{n}.example/", page(rng, "en")) for n in range(90)]
    crawl += [(f"http://s{n}.test/", page(rng, "de")) for n in range(50)]
    crawl += [(f"http://h{n}.big.test/", page(rng, "fr")) for n in range(25)]
    crawl += [("http://intl.big.test/", page(rng, "en")) for _ in range(10)]
    hosts = ["intl.big.test", "new.big.test", "new.test", "new.invalid", None]
    test_pages = [(host, "<img>") for host in hosts] + [
        ("intl.big.test", page(rng, "de"))
    ]
    predictions = predict_languages(spark, model, test_pages + crawl)
    assert [row.lang for row in predictions[:6]] == ["en", "fr", "de", "en", "en", "de"]
    assert (predictions[0].text_lang, predictions[5].host_lang) == (None, "en")

    # The .test suffix has 51/10/25 of the crawl's 51/100/25 de/en/fr pages; none declares a language.
    expected = [
        (suffix_count + 5 * (total + 1) / 179) * (total + 5 * 0.05) / (total + 5)
        for suffix_count, total in [(51, 51), (10, 100), (25, 25)]
    ]
    posteriors = [predictions[2].posteriors[lang] for lang in ("de", "en", "fr")]
    assert posteriors == pytest.approx(
        [value / sum(expected) for value in expected], rel=1e-4
    )


def test_declared_language_is_weighted_by_observed_reliability(spark, model):
    rng = Random(3)
    lang_pairs = (
        [("fr", "FR-ca")] * 20
        + [("de", "en")] * 40
        + [("en", "en")] * 5
        + [("en", None)] * 60
    )
    crawl = [
        (None, page(rng, lang, declared_lang)) for lang, declared_lang in lang_pairs
    ]
    meta_tag = "<meta content='fr' http-equiv=Content-Language>"
    test_pages = [meta_tag, page(rng, "en", "en", 0), page(rng, "en", "fr")]
    predictions = predict_languages(
        spark, model, [(None, html) for html in test_pages] + crawl
    )
    assert [row.declared_lang for row in predictions[:3]] == ["fr", "en", "fr"]
    assert [row.lang for row in predictions[:3]] == ["fr", "de", "en"]


def test_handles_edge_case_pages_and_empty_input(spark, model):
    rng = Random(4)
    long_html = f"<nav>{generate_text(rng, 90_000)}</nav>{generate_text(rng, 5000)} {generate_text(rng, 50_000, 'fr')}"
    rows = [(None, None, None), (1, "", ""), (2, "x", long_html), (2, "x", long_html)]
    pages = create_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS lang", "3 AS vote"
    )
    result = identify_languages(pages, model).select("page_id", "lang", "text_lang")
    assert_same_rows(
        result, [(None, "fr", None), (1, "fr", None), (2, "fr", "fr"), (2, "fr", "fr")]
    )
    assert identify_languages(pages.limit(0), model).isEmpty()
    assert predict_languages(spark, model, [(None, None)])[0].lang == "de"
    untrained_model = NgramLanguageModel.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        predict_languages(spark, untrained_model, [(None, "text")])[0].lang
        == UNDETERMINED
    )
