"""Exact Jaccard self-join of word-shingle sets, using prefix filters with multiple token orderings.

If two sets are similar, their prefixes overlap under any global token ordering. A single ordering
yields many false positives, but few survive several orderings (Rong, Lu, Wang, Du, Chen and Tung,
"Efficient and Scalable Processing of String Similarity Join", 2013). The steps are:

1. Collapse documents with identical sets into one *node*, so exact duplicates are never compared.
2. Require each node's extended prefix, in hash order, to share enough tokens with other nodes'
   prefixes. This needs only one token count and prunes most nodes.
3. Order the remaining nodes' tokens by rarity and bucket the nodes by prefix token. Split skewed
   buckets into bounded-size tiles that together cover all their pairs.
4. Within each tile, keep pairs that share a prefix token under the rarity ordering and every
   additional ordering. Compute the exact overlap only for those pairs.

Nodes that differ only in tokens unique to them, such as one page with varying serial numbers, are
*equivalent*. They have the same edges, so only one is compared when computing connected components.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgelens.llm.arrays import split_batches, to_list_array
from lodgelens.llm.jaccard_tiles import find_similar_pairs, label_connected_components
from lodgelens.llm.rows import (
    ROW_KEY_COLUMNS,
    as_build_side,
    null_to_empty,
    prefilter_by_bitmap,
    build_row_key,
    wrap_and_join,
)
from lodgelens.llm.shingles import shingle_sets
from lodgelens.llm.workers import limit_arrow_batch_size
from lodgelens.operators.graph import connected_components
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import shuffle_partitions, ensure_parallelism

_CHUNK_BYTES = 2**20

# Approximate maximum number of tokens per band (one side of a tile).
_BAND_TOKENS = 2**18


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    See ``shingle_sets`` for how sets are built. Null text, or text without words, has an empty set
    and matches nothing. Each row is a separate document, so duplicate rows match each other; null
    ids sort last. Only ``doc_id`` and ``text`` are read, and empty input yields empty results.
    ``n_orders`` and ``band_size`` (the maximum number of nodes on one side of a tile) only affect
    performance, not results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        n_orders: int = 3,
        band_size: int = 512,
    ):
        if not 0 < threshold <= 1 or min(width, n_orders, band_size) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and the other settings at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        self._docs = docs
        self._threshold = exact_threshold
        self._n_orders = n_orders
        self._band_size = band_size

        sketches = materialize(_build_sketches(docs, width, exact_threshold))
        self._members = materialize(_members(sketches))
        filtered_nodes = materialize(_apply_prefix_filter(sketches, self._members))
        release(sketches)
        token_sets = materialize(_compute_token_sets(docs, filtered_nodes, width))
        self._candidates = materialize(
            _order_tokens_by_rarity(token_sets, exact_threshold)
        )
        release(filtered_nodes, token_sets)

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative_id``, the lowest id with an identical set."""
        return self._members.select(
            "doc_id", F.col("first_id").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return each similar pair of representatives once: ``id_a``, ``id_b`` and ``jaccard``."""
        return self._in_tiles(
            self._candidates,
            _compute_tile_edges,
            "id_a long, id_b long, jaccard double",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and degree ``n_links``.

        ``component_id`` is the lowest id in the row's connected component.
        """
        return self._grouped().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("head.doc_id").alias("component_id"),
            "n_links",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the lowest id in each component, preserving all columns."""
        representatives = self._grouped().where(F.col("row") == F.col("head.row"))
        key_counts = self._members.groupBy(*ROW_KEY_COLUMNS).agg(
            F.count("*").alias("n_rows")
        )
        retained_keys = materialize(
            key_counts.join(representatives.select(*ROW_KEY_COLUMNS), ROW_KEY_COLUMNS)
        )
        joined = wrap_and_join(self._docs, retained_keys)
        result = joined.where(F.col("n_rows") == 1)
        # Only rows with the same id and text need a second shuffle to deduplicate.
        if not retained_keys.where(F.col("n_rows") > 1).isEmpty():
            result = result.unionByName(
                joined.where(F.col("n_rows") > 1).dropDuplicates(ROW_KEY_COLUMNS)
            )
        return result.select("doc.*")

    def _in_tiles(
        self, nodes: DataFrame, tile_func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        threshold = self._threshold
        n_orders = self._n_orders

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_func(tile, threshold, n_orders)

        return _tiles(nodes, self._band_size).applyInArrow(process_tile, schema)

    def _forest(self) -> DataFrame:
        """Return connectivity-preserving edges (``a``, ``b``) with partial ``n_links`` for ``a``.

        Each tile emits only a spanning forest and counts, to avoid shuffling every pair in a dense
        cluster.
        """
        equivalent_nodes = materialize(
            _group_equivalent_nodes(self._candidates, self._threshold)
        )
        is_leader = F.col("node") == F.coalesce("leader", "node")
        leaders = (
            self._candidates.join(as_build_side(equivalent_nodes), "node", "left")
            .where(is_leader)
            .withColumn("copies", F.coalesce("all_copies", "copies"))
        )
        forest = materialize(
            self._in_tiles(
                leaders, _compute_tile_forest, "a long, b long, n_links long"
            )
        )
        external_degrees = forest.groupBy(F.col("a").alias("leader")).agg(
            F.sum("n_links").alias("outward")
        )
        n_links = F.col("inward") + F.when(is_leader, 0).otherwise(F.col("outward"))
        return forest.union(
            lookup_join(equivalent_nodes, external_degrees, ["leader"], "left")
            .fillna({"outward": 0})
            .where(F.col("inward") + F.col("outward") > 0)
            .select("node", "leader", n_links)
        )

    def _grouped(self) -> DataFrame:
        """Return the members with ``n_links`` and ``head``, the first row of their component."""
        forest = self._forest()
        degrees = forest.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        nodes = self._members.where(F.col("row") == F.col("node")).select(
            "node", _id_sort_key()
        )
        linked_nodes = materialize(
            connected_components(forest).join(degrees, "node").join(nodes, "node")
        )

        component_heads = linked_nodes.groupBy("component").agg(
            F.min("rank").alias("head")
        )
        nodes_with_head = lookup_join(
            linked_nodes, component_heads, ["component"]
        ).select("node", "head", "n_links")
        default_head = F.struct(
            F.col("first_id").isNull().alias("has_no_id"),
            F.col("first_id").alias("doc_id"),
            F.col("node").alias("row"),
        )
        return lookup_join(
            self._members, materialize(nodes_with_head), ["node"], "left"
        ).withColumns(
            {
                "head": F.coalesce("head", default_head),
                "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            }
        )


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row").alias(
        "rank"
    )


def _build_sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Assign ``row`` ids and compute each set's ``size``, ``digest`` and hash-ordered ``prefix``.

    The first few tokens shared by two similar sets appear in both prefixes. A set therefore has no
    matches if more than ``may_lack`` of its prefix tokens appear in no other prefix.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-size * threshold.numerator // threshold.denominator)

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        return np.minimum(size // 10 + 1, min_overlap(size))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            token_sets = shingle_sets(chunk["text"], width)
            sizes = np.array([len(tokens) for tokens in token_sets])
            prefix_lengths = sizes - min_overlap(sizes) + prefix_extension(sizes)
            prefixes = np.concatenate(
                [tokens[:n] for tokens, n in zip(token_sets, prefix_lengths)]
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("doc_id", *ROW_KEY_COLUMNS)},
                    "size": sizes,
                    "digest": [xxhash.xxh3_128_digest(tokens) for tokens in token_sets],
                    # The smallest set that could match has the shortest prefix extension.
                    "may_lack": prefix_lengths - prefix_extension(min_overlap(sizes)),
                    "prefix": to_list_array(prefixes, prefix_lengths),
                }
            )

    schema = (
        "doc_id long, row_id long, row_hash long, size long, digest binary, may_lack long, "
        "prefix array<long>"
    )
    texts = ensure_parallelism(
        docs.select(
            F.col("doc_id").cast("long"), *build_row_key(), null_to_empty("text")
        )
    )
    sketches = limit_arrow_batch_size(texts).mapInArrow(sketch_batches, schema)
    return sketches.withColumn("row", F.monotonically_increasing_id())


def _members(sketches: DataFrame) -> DataFrame:
    """Add each row's ``node`` (the first row with the same set) and set row count ``copies``."""
    # Give each empty set a unique digest so empty sets are not treated as duplicates.
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(F.unhex(F.hex("row")))
    rows = sketches.drop("prefix").withColumn("digest", digest)
    nodes = rows.groupBy("digest").agg(
        F.min(_id_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    return (
        lookup_join(rows, nodes, ["digest"])
        .withColumns({"node": F.col("first.row"), "first_id": F.col("first.doc_id")})
        .drop("digest", "first")
    )


def _apply_prefix_filter(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the nodes that pass the prefix filter in hash order."""
    token_counts = (
        sketches.select("row", F.explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("copies"), F.min("row").alias("row"))
        .groupBy("row", "copies")
        .agg(F.count("*").alias("n_tokens"))
    )
    # A token is unique to one node's prefix if its row count equals that node's number of copies.
    pruned_nodes = members.join(token_counts, ["row", "copies"]).where(
        F.col("n_tokens") > F.col("may_lack")
    )
    return (
        members.where((F.col("row") == F.col("node")) & (F.col("size") > 0))
        .join(pruned_nodes.select("node"), "node", "left_anti")
        .select(*ROW_KEY_COLUMNS, "node", "first_id", "copies", "size")
    )


def _compute_token_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute ``tokens`` for the few remaining nodes, which is cheaper than storing every set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            token_sets = shingle_sets(chunk["text"], width)
            tokens = to_list_array(
                np.concatenate(token_sets), np.array([len(s) for s in token_sets])
            )
            yield chunk.drop_columns("text").append_column("tokens", tokens)

    return (
        prefilter_by_bitmap(docs.select(*build_row_key(), null_to_empty("text")), nodes)
        .dropDuplicates(ROW_KEY_COLUMNS)
        .join(as_build_side(nodes), ROW_KEY_COLUMNS)
        .select("node", "first_id", "copies", "size", "text")
        .mapInArrow(
            shingle_batches,
            "node long, first_id long, copies long, size long, tokens array<long>",
        )
    )


def _order_tokens_by_rarity(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return nodes whose rarity-ordered prefix has shared tokens, with those tokens' ``buckets``.

    A token's bucket is the lowest node id containing it. The many tokens shared by a few
    near-duplicates therefore map to one bucket, and each set is shuffled to it only once.
    """
    postings = token_sets.select("node", F.explode("tokens").alias("token"))
    frequencies = materialize(
        postings.groupBy("token")
        .agg(F.count("*").alias("n_nodes"), F.min("node").alias("bucket"))
        .where(F.col("n_nodes") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n_nodes", "bucket", "token")))
    return (
        lookup_join(postings, frequencies, ["token"])
        .groupBy("node")
        .agg(rarest_first.alias("ranked"))
        .join(token_sets.drop("tokens"), "node")
        .withColumn(
            "n_prefix", (F.size("ranked") - _min_overlap(threshold) + 1).cast("int")
        )
        .where(F.col("n_prefix") > 0)
        .withColumns(
            {
                "shared": F.col("ranked.token"),
                "buckets": F.array_distinct(
                    F.slice("ranked.bucket", 1, F.col("n_prefix"))
                ),
            }
        )
        .withColumn(
            "kin",
            F.struct("size", *(F.xxhash64(F.lit(seed), "shared") for seed in range(2))),
        )
        .drop("ranked")
    )


def _group_equivalent_nodes(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` that has equivalents, with its group's ``leader`` and ``all_copies``.

    ``inward`` counts the node's links to rows of other nodes in the same group.
    """
    overlap = F.col("n_prefix") + _min_overlap(threshold) - 1
    union_size = 2 * F.col("size") - overlap
    meets_threshold = (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    internal_degree = F.when(
        meets_threshold, F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    groups = (
        candidates.groupBy("kin")
        .agg(
            F.min("node").alias("leader"),
            F.sum("copies").alias("all_copies"),
            F.count("*").alias("n_nodes"),
        )
        .where(F.col("n_nodes") > 1)
    )
    nodes = candidates.select("node", "kin", "copies", "size", "n_prefix")
    equivalent_nodes = lookup_join(nodes, materialize(groups), ["kin"])
    return equivalent_nodes.select(
        "node", "leader", "all_copies", internal_degree.alias("inward")
    )


def _min_overlap(threshold: Fraction) -> Column:
    return F.ceil(F.col("size") * threshold.numerator / threshold.denominator)


def _tiles(candidates: DataFrame, band_size: int) -> GroupedData:
    """Group nodes by tile. Buckets are hash-partitioned into bands; a tile is a pair of bands."""
    bucket_entries = candidates.withColumn("bucket", F.explode("buckets"))
    required_bands = F.greatest(F.count("*") / band_size, F.sum("size") / _BAND_TOKENS)
    buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("n_nodes"), F.ceil(required_bands).alias("n_bands"))
        .where(F.col("n_nodes") > 1)
        .select("bucket", F.least("n_nodes", "n_bands").alias("n_bands"))
    )
    tile_keys = ["bucket", "low_band", "high_band"]
    return (
        lookup_join(bucket_entries, buckets, ["bucket"])
        .withColumn("band", F.pmod(F.xxhash64("node"), "n_bands"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1)))
        .withColumn("low_band", F.least("band", "other"))
        .withColumn("high_band", F.greatest("band", "other"))
        # Use a fixed partition count, since tiles need far more compute than their size suggests.
        .repartition(shuffle_partitions(candidates), *tile_keys)
        .groupBy(*tile_keys)
    )


def _compute_tile_edges(tile: pa.Table, threshold: Fraction, n_orders: int) -> pa.Table:
    tile = tile.sort_by("first_id")
    a, b, overlap = find_similar_pairs(tile, threshold, n_orders)
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "id_a": tile["first_id"].take(np.minimum(a, b)),
            "id_b": tile["first_id"].take(np.maximum(a, b)),
            "jaccard": overlap / (sizes[a] + sizes[b] - overlap),
        }
    )


def _compute_tile_forest(
    tile: pa.Table, threshold: Fraction, n_orders: int
) -> pa.Table:
    """Return each linked node ``a`` with its component root ``b`` and ``n_links`` in this tile."""
    a, b, _ = find_similar_pairs(tile, threshold, n_orders)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
    roots = nodes[label_connected_components(len(tile), a, b)]
    return pa.table({"a": nodes, "b": roots, "n_links": n_links}).filter(n_links > 0)
