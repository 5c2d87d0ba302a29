"""Approximate set similarity search, in time linear in the number of sets.

Sorting sets by their sorted item hashes places similar sets close together, since the probability
that two share their lowest hashes grows with their Jaccard similarity. Each set is compared with a
few neighbours in several such orderings. This follows the LSH forest approach (Bawa, Condie and
Ganesan, 2005), which has no buckets that could overflow or stay empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators import item_sets
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ordered import with_adjacent_rows
from lodgelens.operators.ranking import top_k
from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import ensure_parallelism


def similar_sets(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    n_orderings: int = 8,
    n_adjacent: int = 10,
) -> DataFrame:
    """Return id, peer_id, rank and exact ``similarity`` for up to ``k`` peers with equal ``keys``.

    Rows have an ``id`` and an array of distinct ``items``; rows with no items are excluded. Rows
    with identical items always match. Increasing ``n_orderings`` or ``n_adjacent`` improves recall
    for other peers.
    """
    set_keys = [*keys, "items"]
    df = materialize(df.select("id", *keys, F.sort_array("items").alias("items")))
    df = df.where(F.size("items") > 0)
    # Rows with identical items tie on similarity, so only their lowest ids can be peers.
    distinct_sets = materialize(
        top_k(df, set_keys, ["id"], k + 1)
        .groupBy(*set_keys)
        .agg(F.min("id").alias("kind_id"), F.collect_list("id").alias("ids"))
    )
    packed = materialize(
        item_sets.pack_item_sets(distinct_sets.withColumn("set", F.col("items")), "set")
    )

    hashes = F.sort_array(F.transform("items", lambda item: F.hash("order_no", item)))
    hashed = (
        ensure_parallelism(packed)
        .withColumn("order_no", F.explode(F.sequence(F.lit(1), F.lit(n_orderings))))
        .select("order_no", *keys, hashes.alias("hashes"), "kind_id", "ids", "set")
    )
    candidates = with_adjacent_rows(
        hashed, ["order_no", *keys], ["hashes"], n_adjacent, "ids", "set"
    )
    similarity = item_sets.jaccard(F.col("set"), F.col("peer.set")).alias("similarity")
    rank_window = Window.partitionBy("kind_id").orderBy(F.desc("similarity"), "peer_id")
    peers = (
        candidates.select("kind_id", "set", F.explode("surroundings").alias("peer"))
        .select("kind_id", similarity, F.explode("peer.ids").alias("peer_id"))
        # Use dense_rank so that a peer found in several orderings counts only once.
        .withColumn("place", F.dense_rank().over(rank_window))
        .where(F.col("place") <= k + 1)
        .groupBy("kind_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("place", "peer_id", "similarity"))
            ).alias("peers")
        )
    )

    peers_by_set = materialize(
        distinct_sets.join(peers, "kind_id").select(*set_keys, "peers")
    )
    top_peers = F.slice(
        F.filter("peers", lambda peer: peer["peer_id"] != F.col("id")), 1, k
    )
    return (
        lookup_join(df, peers_by_set, set_keys)
        .select("id", F.posexplode(top_peers).alias("place", "peer"))
        .select(
            "id", "peer.peer_id", (F.col("place") + 1).alias("rank"), "peer.similarity"
        )
    )
