"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of tables used
to train its models. Every stage except the last preserves the document columns.

    python corpus_pipeline.py TABLES OUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.jaccard_join import JaccardJoin
from lodgelens.llm.line_dedup import drop_duplicate_lines
from lodgelens.llm.mixing import Mixture
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import ensure_parallelism
from lodgelens.session import build_session


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely clean than toxic. Null text is treated as empty."""
    training_dfs = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return queries.train_toxicity_model(*training_dfs).reject(ensure_parallelism(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. Documents left blank by
    deduplication are dropped as duplicates. Null text becomes an empty string.
    """
    deduped_df = drop_duplicate_lines(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept_text").cast("long"))
    should_keep = (F.size("dropped_lines") == 0) | F.col("kept_text").rlike(r"\S")
    return deduped_df.where(should_keep).select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8.
    Documents with no words never match, so they are always kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement so that each language gets its target share of tokens.

    The sample has as many tokens as the scarcest language allows. Missed targets are logged.
    """
    classifier = queries.train_domain_classifier(spark, sf_dir)
    weights = queries.LANGUAGE_WEIGHTS
    return Mixture.fit(docs, classifier, weights, budget=None, max_rate=1.0).sample()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to sequences of length 2048. Empty text yields only the end token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), tables).write.parquet(output)
