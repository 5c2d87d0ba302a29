"""Predefined corpus queries, each taking a Spark session and a directory of Parquet tables.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url, html). Each query applies one operator to the whole table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.domains import DomainClassifier
from lodgelens.llm.html_extraction import extract_main_text
from lodgelens.llm.jaccard_join import JaccardJoin
from lodgelens.llm.language_id import NgramLanguageModel, identify_languages
from lodgelens.llm.line_dedup import drop_duplicate_lines
from lodgelens.llm.mixing import Mixture
from lodgelens.llm.packing import pack_documents
from lodgelens.llm.search import SearchIndex
from lodgelens.llm.tokenization import Vocabulary
from lodgelens.llm.toxicity import ToxicityModel
from lodgelens.runtime.sizing import ensure_parallelism

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using a document's source as its host."""
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text_docs = documents.selectExpr("doc_id", "source AS url", "text")
    corpus = pages.unionByName(text_docs, allowMissingColumns=True)
    predictions = identify_languages(
        corpus, NgramLanguageModel.fit(documents), keys=["page_id", "doc_id"]
    )
    return predictions.drop("posteriors")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of its deduplicated text."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return model.score(ensure_parallelism(documents.select("doc_id", "text"))).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document with an id divisible by 20."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.where(F.col("doc_id") % 20 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return SearchIndex.build(documents).search(queries)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin(documents, width=3, threshold=0.9).components()


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling plan that matches ``LANGUAGE_WEIGHTS`` at the current total token count."""
    documents = read_table(spark, data_dir, "documents")
    mixture = Mixture.fit(
        documents, train_domain_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    )
    posterior_cols = [
        F.col("posteriors")[domain].alias(f"p_{domain}") for domain in mixture.domains
    ]
    return mixture.plan().select(
        "doc_id", "n_tokens", *posterior_cols, "rate", "copies"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out 20% of the labels for evaluation."""
    return ToxicityModel.fit(documents, labels.where(~_is_held_out()))


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier on the documents in ``labels``, using languages as domains."""
    documents = read_table(spark, data_dir, "documents")
    domains = documents.select("doc_id", F.col("lang").alias("domain"))
    labelled = domains.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left_semi"
    )
    return DomainClassifier.fit(documents, labelled)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack with the word-level vocabulary and return each piece's position and token id checksum."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return pack_documents(documents, Vocabulary(path, end_id=1, by_words=True)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
