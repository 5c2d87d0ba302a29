"""Tests for BM25 search against a brute-force reference that scores every document."""

import math
import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import queries
from lodgelens.llm.block_max_wand import Bm25, TopKCollector
from lodgelens.llm.postings import build_inverted_index
from lodgelens.llm.search import SearchIndex
from tests.comparison import create_df
from tests.llm.samples import documents, generate_text


def count_terms(text):
    terms = (word.lower().strip(string.punctuation) for word in (text or "").split())
    return Counter(term for term in terms if term)


def brute_force_bm25(docs, query_rows, k, k1=1.2, b=0.75):
    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: math.log(1 + (len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    avg_doc_length = sum(terms.total() for _, terms in doc_terms) / len(doc_terms)
    norms = [
        k1 * (1 - b + b * terms.total() / avg_doc_length) for _, terms in doc_terms
    ]
    for query_id, text in sorted(query_rows):
        query, scored = count_terms(text), []
        for (doc_id, terms), norm in zip(doc_terms, norms):
            matched = query.keys() & terms.keys()
            term_scores = [
                query[t] * idf[t] * terms[t] * (k1 + 1) / (terms[t] + norm)
                for t in matched
            ]
            scored += [(-math.fsum(term_scores), doc_id)] * bool(matched)
        for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, doc_id, pytest.approx(-neg_score, rel=1e-7), rank


def ranked(hits):
    return [tuple(row) for row in hits.orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize(("block_size", "batch_bytes"), [(16, 2**20), (1024, 4000)])
def test_hits_match_brute_force_across_block_and_batch_sizes(
    spark, block_size, batch_bytes
):
    rng = Random(block_size)

    def make_text(max_words):
        return generate_text(rng, rng.randint(1, max_words), rng.choice(["en", "fr"]))

    texts = [make_text(80) for _ in range(500)] + [make_text(30)] * 40
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    query_rows = list(enumerate([make_text(3) for _ in range(400)] + texts[:30]))
    index = SearchIndex.build(documents(spark, docs).repartition(3), block_size)
    hits = index.search(
        create_df(spark, query_rows, "query_id long, text string"),
        5,
        0.9,
        0.4,
        batch_bytes,
    )
    assert ranked(hits) == list(brute_force_bm25(docs, query_rows, 5, 0.9, 0.4))


def test_queries_are_not_collected_or_broadcast(spark_in_slices, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the queries left the executors")

    rng = Random(1)
    docs = [(n, generate_text(rng, 20)) for n in range(50)]
    docs_df = documents(spark_in_slices, docs)
    index = SearchIndex.build(docs_df)
    monkeypatch.setattr(type(docs_df), "toArrow", fail_if_called)
    monkeypatch.setattr(type(spark_in_slices.sparkContext), "broadcast", fail_if_called)
    hits = index.search(docs_df.toDF("query_id", "text"), batch_bytes=4000)
    assert ranked(hits) == list(brute_force_bm25(docs, docs, 10))


def test_similar_documents_uses_every_twentieth_document_as_query(spark, data_dir):
    docs = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    query_rows = [row for row in docs if row.doc_id % 20 == 0]
    assert ranked(queries.similar_documents(spark, data_dir)) == list(
        brute_force_bm25(docs, query_rows, 10)
    )


def test_prunes_blocks_below_score_threshold():
    def build_blocks(texts):
        return build_inverted_index(
            [pa.record_batch({"id": np.arange(len(texts)), "text": texts})], 20
        )

    (query,) = build_blocks(["common rare"])
    collector = TopKCollector(query, np.ones(2), Bm25(2003, 3.0, 1.2, 0.75), k=3)
    for block in build_blocks(
        ["common common plain"] * 2000 + ["common common rare plain"] * 3
    ):
        collector.visit(block)
    assert collector.hits()["doc_id"].tolist() == [2000, 2001, 2002]
    assert collector.n_fully_scored <= 20


def test_blocks_group_by_language_regardless_of_most_frequent_term():
    texts = (
        ["the the of a"] * 50
        + ["of of the a"] * 10
        + ["le le un"] * 30
        + ["un un le"] * 10
    )
    blocks = build_inverted_index(
        [pa.record_batch({"id": np.arange(len(texts)), "text": texts})], 1024
    )
    assert [sorted(block.ids) for block in blocks] == [
        list(range(60)),
        list(range(60, 100)),
    ]


def test_multilingual_document_queries_match_brute_force_across_batches(spark):
    rng = Random(2)
    languages = ["en"] * 700 + ["fr"] * 25
    texts = [
        generate_text(rng, rng.choice([2, 30, 200]), language) for language in languages
    ]
    # Duplicate documents tie on score, and those with the lowest IDs are read last.
    docs = list(enumerate(texts[:1] * 300 + texts))[::-1]
    query_rows = [*docs[::12], (2000, texts[1] + " the" * 70_000)]
    index = SearchIndex.build(documents(spark, docs).coalesce(1))
    hits = index.search(
        create_df(spark, query_rows, "query_id long, text string"), batch_bytes=30_000
    )
    assert ranked(hits) == list(brute_force_bm25(docs, query_rows, 10))


def test_handles_edge_case_rows_and_index_parquet_round_trip(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "Émile, (x)"), (3, "Émile, (x)")]
    docs += [(4, "x " * 300_000 + "end"), (5, "?")]
    df = documents(spark, [*docs, (None, "end")]).selectExpr(
        "*", "1 AS id", "2 AS terms"
    )
    SearchIndex.build(df).blocks.write.parquet(str(tmp_path / "index"))
    index = SearchIndex(spark.read.parquet(str(tmp_path / "index")))

    query_rows = [(1, "END"), (2, "émile x"), (3, ""), (4, "unknown ?")]
    edge_cases = [(None, "x"), (5, None), (2, "a"), (1, "END")]
    df = create_df(
        spark, query_rows + edge_cases, "query_id long, text string"
    ).selectExpr("*", "1 AS batch")
    assert ranked(index.search(df)) == list(brute_force_bm25(docs, query_rows, 10))
    assert index.search(df.limit(0)).isEmpty()
    assert SearchIndex.build(documents(spark, [])).search(df).isEmpty()
