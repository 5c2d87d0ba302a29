"""Compare generic operators with brute-force results on data with skew, duplicates and nulls."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import item_sets, text_vectors, tfidf
from lodgelens.operators.best_sums import top_items_by_total_score
from lodgelens.operators.cooccurrence import related_items
from lodgelens.operators.frequent import frequent_values
from lodgelens.operators.frequent_sets import frequent_item_sets
from lodgelens.operators.graph import bipartite_pagerank, connected_components
from lodgelens.operators.joins import lookup_join, tiled_join
from lodgelens.operators.ordered import OrderedGroups
from lodgelens.operators.ranking import rank_all, top_k
from tests import brute_force
from tests.comparison import assert_same_rows, create_df
from tests.measuring import rows_moved


def largest_partition_fraction(df) -> float:
    counts = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_mitigates_skew_from_duplicate_rows(spark_in_slices, hot_key):
    key = (
        F.when(F.col("id") % 4 > 0, F.lit(hot_key))
        .otherwise(F.col("id") + 1)
        .alias("key")
    )
    facts = spark_in_slices.range(0, 6400, numPartitions=32).select(key)
    lookup = spark_in_slices.range(3000).select(F.col("id").alias("key"), -F.col("id"))

    joined = lookup_join(facts, lookup, ["key"], "left")
    assert_same_rows(joined, facts.join(lookup, "key", "left").collect())
    assert largest_partition_fraction(facts.join(lookup, "key", "left")) > 0.75
    assert largest_partition_fraction(joined) < 0.3


def test_lookup_join_with_small_fact_table_and_large_lookup(spark):
    facts = create_df(spark, [(7,), (7,), (-1,), (None,)], "key long")
    lookup = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    expected = [(7, -7), (7, -7), (-1, None), (None, None)]
    assert_same_rows(lookup_join(facts, lookup, ["key"], "left"), expected)


def test_tiled_join_distributes_hot_key_across_partitions(spark_in_slices):
    def make_skewed_df(id_col: str, n_hot: int):
        key = F.when(F.col("id") < n_hot, 0).otherwise(F.col("id"))
        return spark_in_slices.range(500).select(
            key.alias("key"), F.col("id").alias(id_col)
        )

    left = make_skewed_df("a", 200)
    right = make_skewed_df("b", 60)
    pairs = tiled_join(left, right, ["key"], F.col("a") >= F.col("b"))
    assert_same_rows(pairs, left.join(right, "key").where("a >= b").collect())
    assert largest_partition_fraction(pairs) < 0.3


@pytest.fixture(scope="module")
def grouped_rows() -> list[tuple]:
    """Return sorted (key, position, value) rows. The null key spans most partitions."""
    rng = Random(2)
    sizes = {None: 600, "a": 1, "b": 200, "c": 3}
    values = [None, 1, 5]
    return [
        (key, pos, rng.choice(values)) for key, n in sizes.items() for pos in range(n)
    ]


def test_ordered_groups_lag_lead_and_running_total_span_partitions(
    spark_in_slices, grouped_rows
):
    df = create_df(spark_in_slices, grouped_rows[::-1], "key string, at int, value int")
    # The filter empties entire partitions in the middle of the largest group.
    result = (
        OrderedGroups.sort(df, ["key"], ["at"])
        .where(~F.col("at").between(150, 450))
        .with_previous("before", "value")
        .with_next("after", "value")
        .with_running_total("total", F.coalesce("value", F.lit(0)))
    )
    expected = []
    for _, group in groupby(grouped_rows, key=lambda row: row[0]):
        filtered = [row for row in group if not 150 <= row[1] <= 450]
        values = [None, *(row[2:] for row in filtered), None]
        totals = accumulate(row[2] or 0 for row in filtered)
        expected += [
            (*row, *extra) for row, *extra in zip(filtered, values, values[2:], totals)
        ]
    assert_same_rows(result.rows, expected)


def test_global_ranking_uses_multiple_partitions(spark_in_slices):
    ranked = rank_all(spark_in_slices.range(2000), [], [F.desc("id")])
    assert_same_rows(ranked, [(value, 2000 - value) for value in range(2000)])
    assert largest_partition_fraction(ranked.where("rank > 0")) < 0.5


@pytest.mark.parametrize("k", [0, 2, 5000])
def test_top_k(spark_in_slices, grouped_rows, k):
    df = create_df(spark_in_slices, grouped_rows, "key string, at int, value int")
    expected = [(*row, row[1] + 1) for row in grouped_rows if row[1] < k]
    assert_same_rows(top_k(df, ["key"], ["at"], k), expected)


def test_packed_overlap_is_exact_beyond_64_items(spark):
    rng = Random(3)
    lists = [
        [f"i{int(rng.random() ** 2 * 150)}" for _ in range(n % 25)] for n in range(60)
    ]
    df = create_df(
        spark, list(enumerate([*lists, None])), "id int, items array<string>"
    )
    packed = item_sets.pack_item_sets(df, "items")
    pairs = packed.toDF("a", "first").crossJoin(packed.toDF("b", "second"))
    overlap = item_sets.overlap(F.col("first"), F.col("second")).alias("overlap")
    expected = [
        (a, b, (Counter(first) & Counter(second)).total())
        for a, first in enumerate(lists)
        for b, second in enumerate(lists)
    ]
    assert_same_rows(pairs.select("a", "b", overlap).dropna(), expected)


def test_common_and_rare_terms_are_each_joined_once(spark_at_scale):
    words = ["a" * 100, *(f"w{i}" for i in range(30))]
    terms = create_df(
        spark_at_scale, [(word, 5) for word in words], "term string, df long"
    )
    counts = create_df(
        spark_at_scale, enumerate([*words, *words, "", None]), "id int, term string"
    )
    joined = tfidf.join_terms(counts, terms, n_common=7).select("id", "term", "df")
    assert_same_rows(joined, [(i, word, 5) for i, word in enumerate(2 * words)])


def test_cosine_similarity_never_exceeds_upper_bound(spark):
    rng = Random(4)
    texts = [
        " ".join(f"w{rng.random() ** 4 * 300:.0f}" for _ in range(n))
        for n in range(1, 60)
    ]
    documents = create_df(spark, list(enumerate(texts)), "id int, text string")
    vocabulary = tfidf.Vocabulary.of_texts(documents, "text")
    vectors = text_vectors.build_tfidf_vectors(documents, "id", "text", vocabulary)
    cols = F.col("first"), F.col("second")
    pairs = vectors.toDF("a", "first").crossJoin(vectors.toDF("b", "second"))
    scores = pairs.select(
        "a", "b", text_vectors.cosine(*cols), text_vectors.cosine_upper_bound(*cols)
    )
    for a, b, cosine, bound in scores.collect():
        assert 0 <= cosine <= bound
        assert a != b or cosine == pytest.approx(1)


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark_in_slices):
    n = F.col("id")
    value = (
        F.when(n % 50 == 0, "often")
        .when(n % 100 == 1, "just")
        .when(n % 250 == 2, "seldom")
    )
    df = spark_in_slices.range(200_000).select(
        value.otherwise(n.cast("string")).alias("value")
    )
    assert frequent_values(df.where("value = 'never'"), "value", 0.01).isEmpty()
    actual = {row.value: row for row in frequent_values(df, "value", 0.01).collect()}
    assert set(actual) == {"often", "just"}
    assert actual["just"].total == 200_000
    assert abs(actual["just"].approx_count - 2000) <= 500


def test_connected_components_on_long_chain_star_and_self_loops(spark_at_scale):
    nodes = Random(5).sample(range(-(2**62), 2**62, 2**40), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    isolated = nodes[890:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(isolated, isolated),
    ]
    edges_df = create_df(spark_at_scale, edges, "a long, b long")
    actual = connected_components(edges_df, edges_per_chunk=120)
    assert_same_rows(actual, brute_force.components(edges).items())


@pytest.mark.parametrize("iterations", [3, 6])
def test_pagerank_with_hub_split_across_adjacency_lists(spark_at_scale, iterations):
    rng = Random(6)
    edges = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(90)) for _ in range(300)
    ]
    edges_df = create_df(spark_at_scale, edges, "item long, user long")
    scores = bipartite_pagerank(edges_df, "item", "user", iterations, list_length=4)

    expected = brute_force.pagerank(
        [(("item", a), ("user", b)) for a, b in edges], iterations
    )
    degrees = Counter(item for item, _ in set(edges))
    assert_same_rows(
        scores, [(item, n, expected["item", item]) for item, n in degrees.items()]
    )


@pytest.mark.parametrize("busy_above", [1, 25])
def test_related_items_are_exact_regardless_of_heavy_user_threshold(spark, busy_above):
    rng = Random(7)
    sizes = [120, 110, 90, 60, *[30] * 8, *[4] * 60]
    pairs = [
        (user, item)
        for user, n in enumerate(sizes)
        for item in rng.sample(range(120), n)
    ]
    pairs += [(user, item) for user in range(len(sizes)) for item in (5, 77)]
    item_users = defaultdict(set)
    for user, item in pairs:
        item_users[item].add(user)

    expected = []
    for item, users in item_users.items():
        overlaps = sorted(
            (-len(users & item_users[other]), other)
            for other in item_users
            if other != item
        )
        expected += [
            (item, rank, other, -n, -n / len(users | item_users[other]))
            for rank, (n, other) in enumerate(overlaps[:3], 1)
            if n <= -2
        ]
    actual = related_items(
        create_df(spark, pairs, "user long, item long"), 3, busy_above
    )
    assert_same_rows(actual, expected)


def test_related_items_avoid_pair_explosion_when_users_have_every_item(spark):
    # A naive self-join would produce 30 billion pairs.
    interactions = spark.range(300_000).selectExpr("id % 3 AS user", "id div 3 AS item")
    related = related_items(interactions, 2)
    assert_same_rows(related.groupBy("shared", "jaccard").count(), [(3, 1.0, 200_000)])
    assert related.agg(F.max("other")).first()[0] == 2


def test_heavy_user_item_pairs_are_not_materialized_or_shuffled(spark):
    def count_rows_moved(n_items: int) -> int:
        df = spark.range(20 * n_items).selectExpr(
            "id % 20 AS user", "id div 20 AS item"
        )
        with rows_moved(spark) as metrics:
            assert (
                related_items(df.where("pmod(hash(user, item), 10) < 3"), 10).count()
                > n_items
            )
        return metrics.total()

    assert count_rows_moved(3000) < 3.6 * count_rows_moved(1000)


def test_top_items_by_total_score_includes_low_ranked_entries_in_totals(spark_at_scale):
    rng = Random(8)
    scores = {
        (a, b): rng.randint(1, 10**9)
        for a in range(12)
        for b in range(20 * a)
        if a != b
    }
    user_items = {user: rng.sample(range(12), rng.randint(1, 5)) for user in range(40)}
    expected = []
    for user, items in user_items.items():
        totals = Counter(
            {b: sum(scores.get((a, b), 0) for a in items) for b in range(240)}
        )
        top_items = [
            (b, total) for b, total in totals.most_common() if total and b not in items
        ][:3]
        expected += [(user, *entry, rank) for rank, entry in enumerate(top_items, 1)]
    interactions = [
        (user, item) for user, items in user_items.items() for item in items
    ]
    score_rows = [(*pair, score) for pair, score in scores.items()]
    actual = top_items_by_total_score(
        create_df(spark_at_scale, interactions, "user long, item long"),
        create_df(spark_at_scale, score_rows, "item long, other long, score long"),
        n=3,
        page=4,
    )
    assert_same_rows(actual, expected)


def test_frequent_itemsets_match_brute_force(spark_at_scale):
    rng = Random(9)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(0, 5))) for _ in range(300)]
    counts = Counter(
        subset
        for basket in baskets
        for n in range(1, 6)
        for subset in combinations(basket, n)
    )
    actual = frequent_item_sets(
        create_df(spark_at_scale, zip(baskets), "items array<string>"), 12
    )
    assert_same_rows(
        actual, [(list(items), n) for items, n in counts.items() if n >= 12]
    )


def test_top_k_limits_rows_before_shuffle_for_large_k(spark):
    df = (
        spark.newSession()
        .range(0, 100_000, numPartitions=4)
        .withColumn("key", F.col("id") % 2)
    )
    with rows_moved(spark) as metrics:
        assert len(top_k(df, ["key"], ["id"], 1500).collect()) == 3000
    assert metrics["shuffled"] == 4 * 3000
