"""Tests for the toxicity classifier."""

import zlib
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.char_ngrams import get_distinct_ngrams
from lodgelens.llm.rows import sample_labelled_texts
from lodgelens.llm.toxicity import ToxicityModel
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import documents, generate_text

# Made-up insults.
INSULTS = ["zorkface", "vlampnik", "grobnax"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 40)} {rng.choice(INSULTS) if doc_id % 8 == 0 else ''}",
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    labels += [(None, 1), (1, None), (8, 0), (9999, 1)]
    docs = documents(spark, [*rows, (None, "x"), (3, None)])
    return ToxicityModel.fit(docs, create_df(spark, labels, "doc_id long, toxic int"))


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "Ab, é\U0001f33f ab", "x", "aaaaaaa"]
    text_indices, _ = get_distinct_ngrams(pa.array(texts), (2, 4), 32)
    for text_index, text in enumerate(texts):
        padded = f" {text.lower().replace(',', ' ')} "
        ngrams = {
            padded[start : start + n]
            for n in (2, 4)
            for start in range(len(padded) - n + 1)
        }
        assert (text_indices == text_index).sum() == len(ngrams)


def test_classifies_held_out_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = queries.read_table(spark, larger_data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, larger_data_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert len(rows) == queries.read_table(spark, larger_data_dir, "documents").count()
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    holdout = rows[rows.held_out & rows.toxic.notna()]
    assert holdout[holdout.toxic == 1].predicted.mean() >= 0.85
    assert holdout[holdout.toxic == 0].predicted.mean() <= 0.01


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(Random(2), 200_000)
    docs = documents(spark, [(1, clean_text), (2, f"{clean_text} ZORKFACE! Grobnax.")])
    assert [row.doc_id for row in model.reject(docs).collect()] == [1]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    clean_rows = [(None, None, "a", 1), (1, "", "b", 2), (1, "", "b", 2)]
    schema = "doc_id long, text string, toxicity string, doc int"
    docs = create_df(spark, [*clean_rows, (2, "vlampnik", "c", 3)], schema)
    assert_same_rows(model.reject(docs), clean_rows)
    assert len({row.toxicity for row in model.score(docs).collect()}) == 2
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_rejects_nothing_without_toxic_training_examples(spark, labels):
    docs = documents(spark, [(1, "a"), (2, "b")])
    untrained = ToxicityModel.fit(
        docs, create_df(spark, labels, "doc_id long, toxic int")
    )
    assert untrained.reject(docs).count() == 2


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.col("id").alias("text")
    )
    sampled_rows = sample_labelled_texts(docs, docs, "text", 100).collect()
    assert len(sampled_rows) == 100
    assert_same_rows(
        sample_labelled_texts(docs, docs.repartition(3), "text", 100), sampled_rows
    )
