"""Tests for Order MinHash against a reference implementation and expected similarities."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgelens.llm.fingerprints import OrderMinHash, to_hex, likeness
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import assert_runs_in_the_jvm, documents
from tests.llm.spark_hash import xxhash64


def compute_similarities(spark, minhash, pairs):
    df = create_df(spark, pairs, "a string, b string")
    df = minhash.with_fingerprint(
        minhash.with_fingerprint(df, "a", "of_a"), "b", "of_b"
    )
    return [
        row[0] for row in df.select(likeness(F.col("of_a"), F.col("of_b"))).collect()
    ]


def reference_fingerprint(text, k, tuple_size, n_components):
    """Yield each fingerprint component by re-sorting all occurrence-numbered k-mer hashes."""
    words = text.split()
    counts = Counter()
    hashes = []
    for i in range(len(words) - k + 1):
        kmer = xxhash64(*words[i : i + k]) >> 28 << 28
        hashes.append(
            xxhash64(kmer, (counts[kmer], 4)) >> 28 << 28 if counts[kmer] else kmer
        )
        counts[kmer] += 1
    for component in range(n_components):
        origin = -(2**63) + component * (2**64 // n_components)
        min_hashes = sorted(hashes, key=lambda value: (value - origin) % 2**64)[
            :tuple_size
        ]
        yield xxhash64((component, 4), *sorted(min_hashes, key=hashes.index))


def test_fingerprints_match_reference_implementation(spark):
    rng = Random(1)
    texts = [" ".join(rng.choices("abcé", k=n)) for n in (4, 5, 9, 17, 33, 64, 65, 700)]
    result = OrderMinHash(2, 3, 12).with_fingerprint(documents(spark, enumerate(texts)))
    expected = [(text, list(reference_fingerprint(text, 2, 3, 12))) for text in texts]
    assert_same_rows(result.drop("doc_id"), expected)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = [f"w{i}" for i in range(4000)]
    text = " ".join(words)

    def replace_every(step):
        return " ".join("x" if i % step == 0 else word for i, word in enumerate(words))

    variants = [
        text,
        replace_every(20),
        replace_every(5),
        " ".join(words[2000:] + words[:2000]),
    ]
    variants += [" ".join(reversed(words)), f"{text} {text}"]
    scores = compute_similarities(
        spark, OrderMinHash(1, 2, 512), [(text, variant) for variant in variants]
    )
    # A tuple matches only if both of its words appear in both texts, in the same order.
    assert scores == pytest.approx(
        [1, (19 / 21) ** 2, (4 / 6) ** 2, 0.5, 0, 0.25], abs=0.07
    )


def test_character_kmers_handle_text_without_spaces(spark):
    text = "".join(
        chr(0x4E00 + offset) for offset in Random(2).choices(range(500), k=600)
    )
    pairs = [(text, f"{text[:300]}。{text[301:]}"), (text, text[::-1]), ("", None)]
    edited_sim, reversed_sim, empty_sim = compute_similarities(
        spark, OrderMinHash(k=4, by_characters=True), pairs
    )
    assert edited_sim > 0.85 and reversed_sim == 0 and empty_sim == 1


def test_handles_null_empty_short_and_long_texts(spark):
    long_text = "a " * 200_000
    pairs = [(None, ""), ("", " \n"), ("a", "a"), ("a", "b"), ("a", ""), ("a b", "b a")]
    assert compute_similarities(
        spark, OrderMinHash(), [*pairs, (long_text, long_text)]
    ) == [1, 1, 1, 0, 0, 0, 1]


def test_preserves_rows_and_columns_without_shuffle(spark):
    schema = "doc_id long, text string, units int, circle int, doc int, fingerprint int"
    docs = create_df(spark, [(None, "a b c", 1, 2, 3, 4)] * 2, schema)
    result = OrderMinHash().with_fingerprint(docs)
    hex_lengths = result.withColumn(
        "fingerprint", F.length(to_hex(F.col("fingerprint")))
    )
    assert_same_rows(hex_lengths, [(None, "a b c", 1, 2, 3, 1024)] * 2)
    assert OrderMinHash().with_fingerprint(docs.limit(0)).isEmpty()
    assert_runs_in_the_jvm(result)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
