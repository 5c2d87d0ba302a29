"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from lodgelens.llm import definitions, queries
from lodgelens.llm.jaccard_join import JaccardJoin
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import assert_matches_reference, documents, generate_text, words


def generate_near_duplicates(rng):
    """Generate edited copies, often near the threshold, and texts with a two-word vocabulary."""
    texts = []
    for length in (1, 2, 4, 9, 12, 22, 40, 60, 150):
        variants = [words(rng, length)]
        for _ in range(24):
            variant = list(rng.choice(variants))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(70)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "n_orders", "band_size"),
    [(3, "0.9", 3, 512), (5, "0.8", 4, 5), (1, "0.5", 1, 9)],
)
def test_results_match_brute_force(
    spark_at_scale, width, threshold, n_orders, band_size
):
    texts = generate_near_duplicates(Random(width))
    shingles = [
        frozenset(
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        )
        for tokens in map(str.split, texts)
    ]
    links = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    }
    component_ids = list(range(len(shingles)))
    for a, b in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    canonical = [
        shingles.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingles)
    ]

    docs = documents(spark_at_scale, enumerate(texts))
    join = JaccardJoin(docs, width, float(threshold), n_orders, band_size)
    canonical_links = [
        (a, b, sim)
        for (a, b), sim in links.items()
        if (canonical[a], canonical[b]) == (a, b)
    ]
    assert len(canonical_links) > 100
    assert_same_rows(join.links(), canonical_links)
    assert_same_rows(join.membership(), enumerate(canonical))
    n_links = [sum(i in pair for pair in links) for i in range(len(shingles))]
    assert_same_rows(
        join.components(),
        zip(range(len(shingles)), map(len, shingles), component_ids, n_links),
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_components(spark, data_dir)
    assert_matches_reference(
        result, data_dir, definitions.NEAR_DUPLICATE_COMPONENTS_SQL
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(Random(1), 150_000)
    retained = [(1, None), (2, ""), (3, " \n"), (4, "A\x0bb"), (4, "É"), (6, "é")]
    retained += [(7, long_text), (None, "c")]
    duplicates = [(5, " a b "), (None, "a b"), (6, "é"), (8, f"{long_text} more")]
    rows = [(*row, 0, 1, 2) for row in retained + duplicates]
    join = JaccardJoin(
        create_df(spark, rows, "doc_id long, text string, node int, row int, doc int")
    )
    assert_same_rows(join.deduplicated(), rows[: len(retained)])
    assert_same_rows(
        join.components().drop("n_shingles"),
        [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (4, 4, 0), (6, 6, 1), (7, 7, 1)]
        + [(None, None, 0), (5, 4, 2), (None, 4, 2), (6, 6, 1), (8, 7, 1)],
    )


def test_avoids_pair_explosion_for_exact_and_numbered_duplicates(spark):
    # Enumerating all pairs would produce twenty billion rows.
    text_expr = "concat('a b c d e f g h i j k l m n ', id * (id % 2)) AS text"
    docs = spark.range(200_000).selectExpr("id AS doc_id", text_expr)
    result = (
        JaccardJoin(docs)
        .components()
        .groupBy("n_shingles", "component_id", "n_links")
        .count()
    )
    assert_same_rows(result, [(11, 0, 199_999, 200_000)])


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.links().isEmpty() and join.deduplicated().isEmpty()
