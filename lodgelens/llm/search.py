"""Exact BM25 top-k search over a sharded inverted index, merging the per-shard results.

Every shard scores with the global document count, mean length and document frequencies. Its local
top k therefore includes all of its documents in the global top k, and the result does not depend on
how the corpus is sharded.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgelens.llm.block_max_wand import Bm25, TopKCollector
from lodgelens.llm.postings import BLOCK_SCHEMA, PostingBlock, build_inverted_index
from lodgelens.llm.rows import null_to_empty
from lodgelens.llm.workers import limit_arrow_batch_size
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import input_bytes, ensure_parallelism

# Query blocks are large because a document's postings are decoded once per query block.
_QUERY_BLOCK_SIZE = 12 * 2**10

# Running several batches in one job keeps all cores busy while one waits on a straggler shard.
_BATCHES_PER_GROUP = 8

# Large shards prune better and send less data to the merge, but cost more to retry on failure.
_SHARD_BYTES = 2**30

_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


class _StoredBatch(NamedTuple):
    """The Parquet ``files`` in shared storage that contain one batch of a table."""

    number: int
    files: list[str]

    @classmethod
    def all_of(cls, df: DataFrame, n_batches: int) -> list[Self]:
        batch_files = df.select("batch", F.input_file_name().alias("file"))
        files_by_batch = dict(
            batch_files.groupBy("batch").agg(F.collect_set("file")).collect()
        )
        return [
            cls(number, files_by_batch.get(number, [])) for number in range(n_batches)
        ]

    def read(self) -> pa.Table:
        tables = []
        for uri in self.files:
            # Arrow accepts only ASCII URIs and uses s3 in place of Hadoop's s3a and s3n schemes.
            file_system, path = FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", quote(uri, "%/:@"))
            )
            with file_system.open_input_file(path) as file:
                table = pq.ParquetFile(file).read(use_threads=False)
            tables.append(table.filter(pc.equal(table["batch"], self.number)))
        return pa.concat_tables(tables)


class SearchIndex:
    """An inverted index backed by ``blocks``, a DataFrame that can be saved as Parquet and reloaded."""

    def __init__(self, blocks: DataFrame):
        self.blocks = limit_arrow_batch_size(blocks)
        with _small_scan_batches(blocks.sparkSession):
            n_documents, n_words = blocks.agg(
                F.sum(F.size("ids")), F.sum("n_words")
            ).first()
            self.frequencies = materialize(
                blocks.select(F.inline(F.arrays_zip("terms", "sizes")))
                .groupBy(F.col("terms").alias("term"))
                .agg(F.sum("sizes").alias("frequency"))
            )
        self.n_documents = n_documents or 0
        self.mean_length = n_words / n_documents if n_words else 1.0

    @classmethod
    def build(cls, docs: DataFrame, block_size: int = 1024) -> Self:
        """Index the full ``text`` of every row with a non-null ``doc_id``, without shuffling texts.

        Null text is treated as empty. Duplicate rows are indexed separately, and other columns are
        ignored. ``block_size`` is the number of documents that share the same block-max bounds.
        """
        if not 1 <= block_size <= 2**16:
            raise ValueError("block_size must be from 1 to 65536")
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"), null_to_empty("text")
        ).dropna()
        return cls(_build_inverted_index(ensure_parallelism(texts), block_size))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        batch_bytes: int = 48 * 2**20,
    ) -> DataFrame:
        """Return the top ``k`` hits (``doc_id``, ``score``, ``rank``) for each ``query_id``'s ``text``.

        Query terms count once per occurrence. Only documents sharing a term with the query match,
        so a null or empty query has no hits. Ties go to the lower id. Queries with a null id are
        dropped, and duplicate query ids are deduplicated by keeping the maximum text.

        Queries are stored in batches of about ``batch_bytes`` of text, which shard tasks read from
        shared storage with Arrow's filesystem client. Each batch scans the index once, and the
        hits for each group of batches are materialized before the next group starts.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k must be at least 1, k1 at least 0, and b from 0 to 1")
        query_texts = materialize(
            queries.select(
                F.col("query_id").cast("long").alias("id"), null_to_empty("text")
            )
            .dropna()
            .groupBy("id")
            .agg(F.max("text").alias("text"))
        )
        n_bytes = query_texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        n_batches = n_bytes // batch_bytes + 1
        query_index = _build_inverted_index(
            query_texts.repartition(n_batches), _QUERY_BLOCK_SIZE
        )
        query_terms = query_index.select(
            "batch", F.explode("terms").alias("term")
        ).distinct()
        term_stats = query_terms.join(self.frequencies, "term")
        term_stats = materialize(term_stats.repartitionByRange("batch", "term"))

        bm25 = Bm25(self.n_documents, self.mean_length, k1, b)
        batches = zip(
            _StoredBatch.all_of(query_index, n_batches),
            _StoredBatch.all_of(term_stats, n_batches),
        )
        batch_hits = [self._search_batch(*batch, bm25, k) for batch in batches]
        starts = range(0, n_batches, _BATCHES_PER_GROUP)
        hits = [
            _merge_top_k(batch_hits[start : start + _BATCHES_PER_GROUP], k)
            for start in starts
        ]
        release(query_texts, query_index, term_stats)
        return reduce(DataFrame.union, hits)

    def _search_batch(
        self, query_batch: _StoredBatch, stats_batch: _StoredBatch, bm25: Bm25, k: int
    ) -> DataFrame:
        sc = self.blocks.sparkSession.sparkContext

        def search_shard(
            index_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not stats_batch.files:
                return
            query_blocks, term_stats = query_batch.read(), stats_batch.read().sort_by(
                "term"
            )
            terms, idf = term_stats["term"].to_numpy(), bm25.idf(
                term_stats["frequency"].to_numpy()
            )
            # A term missing from the corpus gets an adjacent entry's weight, which is never used.
            idf = np.append(idf, 0.0)
            collectors = [
                TopKCollector(block, idf[np.searchsorted(terms, block.terms)], bm25, k)
                for block in PostingBlock.read_all(query_blocks)
            ]
            del query_blocks, term_stats, terms, idf
            pa.default_memory_pool().release_unused()
            for index_batch in index_batches:
                for block in PostingBlock.read_all(index_batch):
                    for collector in collectors:
                        collector.visit(block)
            yield from (pa.record_batch(collector.hits()) for collector in collectors)

        n_shards = max(sc.defaultParallelism, input_bytes(self.blocks) // _SHARD_BYTES)
        return self.blocks.coalesce(n_shards).mapInArrow(
            search_shard, "query_id long, doc_id long, score double"
        )


def _merge_top_k(batch_hits: list[DataFrame], k: int) -> DataFrame:
    """Merge the per-shard hits of several batches and materialize the top ``k`` for each query."""
    hits = reduce(DataFrame.union, batch_hits)
    with _small_scan_batches(hits.sparkSession):
        return materialize(top_k(hits, ["query_id"], [F.desc("score"), "doc_id"], k))


def _build_inverted_index(texts: DataFrame, block_size: int) -> DataFrame:
    """Materialize posting blocks from ``id`` and ``text``, with the partition id as ``batch``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.as_row() for block in build_inverted_index(batches, block_size))

    blocks = limit_arrow_batch_size(texts).mapInArrow(
        index_partition, from_arrow_schema(BLOCK_SCHEMA)
    )
    return materialize(blocks.withColumn("batch", F.spark_partition_id()))


@contextmanager
def _small_scan_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader batch size.

    Each block is a multi-megabyte row, and Spark decodes thousands of rows at once by default.
    """
    previous_size = spark.conf.get(_READER_BATCH_SIZE_KEY)
    spark.conf.set(_READER_BATCH_SIZE_KEY, 4)
    try:
        yield
    finally:
        spark.conf.set(_READER_BATCH_SIZE_KEY, previous_size)
