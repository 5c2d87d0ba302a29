"""Tests for tokenization and sequence packing against the tokenizer's reference token IDs."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from lodgelens.llm import queries
from lodgelens.llm.packing import (
    POOL_SIZE,
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_conversations,
    pack_documents,
)
from lodgelens.llm.tokenization import Vocabulary
from tests.comparison import create_df
from tests.llm.samples import documents, generate_text

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)
WORD_VOCABULARY = Vocabulary(WORD_BPE_PATH, 1, by_words=True)


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def sequences_of(pieces):
    """Group pieces by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


FRAGMENTS = [*"aZ7~'sΣ́é.\0 \t\n\x0b\x1c\x85\xa0 漢\U0001f33f", "<|endoftext|>", "'ll"]


@given(
    strategies.lists(strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join))
)
@settings(deadline=None, max_examples=300, database=None)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    ids, sizes = WORD_VOCABULARY.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]
    assert sizes.tolist() == [len(reference_token_ids(text)) for text in texts]


def test_packed_documents_cover_each_token_once_with_low_padding(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    expected = {
        row.doc_id: np.array(reference_token_ids(row.text), "<u4") for row in docs
    }
    pieces = queries.packed_documents(spark, data_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences_of(pieces)
    ]
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_packs_pieces_with_complementary_demands_together():
    # Packing by length alone would pair the 5-token pieces, leaving the two 4-token
    # pieces, which cannot share a sequence.
    demands = np.array([[5, 5, 4, 4], [1, 1, 1, 1], [0, 0, 4, 4]], float)
    sequences = fill_sequences(demands, np.array([10.0, 3.0, 4.0]))
    assert sorted(map(sorted, sequences)) == [[0, 2], [1, 3]]


def test_conversation_packing_respects_limits_and_preserves_loss_masks(spark):
    # Synthetic chat turns.
    rng = Random(1)
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            generate_text(rng, rng.randint(0, 12)),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 6))
    ]
    turns += [
        (None, None, None, None),
        (150, 0, "assistant", "b"),
        (150, 0, "assistant", "b"),
    ]
    turns_df = create_df(
        spark, turns[::-1], "conv_id long, turn long, role string, text string"
    )
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    pieces = pack_conversations(
        turns_df, Vocabulary(WORD_BPE_PATH, 1, by_words=True), limits
    ).collect()

    for sequence in sequences_of(pieces):
        assert len(sequence) <= 3 and sum(piece.length for piece in sequence) <= 96
        assert sum(piece.n_loss for piece in sequence) <= 40
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        mask = np.unpackbits(
            np.frombuffer(piece.loss_mask, np.uint8), bitorder="little"
        )
        assert mask.sum() == piece.n_loss
        actual[piece.conv_id] += zip(unpack_token_ids(piece), mask.tolist())
    for conv_id, _, role, text in turns:
        expected[conv_id] += [
            (token, role == "assistant") for token in reference_token_ids(text)
        ]
    assert actual == expected


def test_long_conversation_is_split_into_parts(spark):
    turns = spark.range(2500).selectExpr(
        "1 AS conv_id", "0 AS turn", "'' AS role", "'' AS text"
    )
    pieces = pack_conversations(turns, Vocabulary(WORD_BPE_PATH, 1)).collect()
    assert {piece.part: piece.n_tokens for piece in pieces} == {
        0: 1024,
        1: 1024,
        2: 452,
    }


def test_assembled_sequences_decode_to_original_texts(spark):
    rng = Random(2)
    texts = [
        f" {generate_text(rng, rng.randint(0, 9), 'fr')}\n"
        for _ in range(2 * POOL_SIZE + 9)
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    pieces = pack_documents(
        docs, Vocabulary(BYTE_BPE_PATH, 50256), SequenceLimits(128, 16, 128)
    )
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    rows = assemble_sequences(pieces).collect()
    decoded = "".join(
        tokenizer.decode(unpack_token_ids(row), skip_special_tokens=False)
        for row in rows
    )
    assert sorted(decoded.split("<|endoftext|>")[:-1]) == sorted(texts)
    assert all(sum(row.lengths) == len(unpack_token_ids(row)) <= 128 for row in rows)


def test_packs_edge_case_rows_independently_of_input_order(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (4, "a " * 300_000)]
    vocabulary = Vocabulary(WORD_BPE_PATH, 1, by_words=True)

    def pack_rows(rows):
        docs = documents(spark, rows).selectExpr(
            "*", "1 AS turns", "2 AS part", "3 AS length"
        )
        return pack_documents(docs.coalesce(1), vocabulary).collect()

    pieces, token_counts = pack_rows(rows), Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {1: 1, 2: 1, 3: 4, None: 2, 4: 300_001}
    assert pack_rows(rows[::-1]) == pieces
    assert pack_rows([]) == []


def test_rejects_zero_loss_token_limit():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
