"""Sequence packing for training examples, solved as vector bin packing.

Each sequence has three limits: tokens, segments and loss tokens. Sequences are filled using the
dot-product heuristic: among the pieces that still fit, pick the one whose demand vector best aligns
with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin
Packing", 2011). As a result, long prompts are packed together with long answers.

Each task packs its own partition using a bounded pool, so tokens are never shuffled. Every token
belongs to exactly one piece, and the output has one row per piece:

- the example's id and its total ``n_tokens``;
- ``start`` and ``length`` within the example, and ``n_loss``, the piece's loss token count;
- ``sequence_id`` and the ``offset`` within that sequence, contiguous from 0;
- ``ids``, as little-endian unsigned 32-bit integers;
- ``loss_mask``, with one bit per token, least significant bit first.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgelens.llm.arrays import sizes_to_offsets, chunk_by_size
from lodgelens.llm.rows import null_to_empty
from lodgelens.llm.tokenization import Vocabulary
from lodgelens.llm.workers import limit_arrow_batch_size, cache_per_worker
from lodgelens.operators.ranking import rank_all

# Approximate number of candidate pieces for the heuristic, and bytes of text tokenized per chunk.
POOL_SIZE = 2048
_CHUNK_BYTES = 4 * 2**20
_PIECES_PER_BATCH = 512

# Maximum number of conversation turns collected into one example, which bounds the row size.
TURNS_PER_EXAMPLE = 1024

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("example_id", "part", "n_tokens", "start", "length", "n_loss")
    ]
    + [("ids", pa.binary()), ("loss_mask", pa.binary())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    example_id: int | None
    part: int | None
    n_tokens: int
    start: int
    length: int
    n_loss: int
    ids: bytes
    loss_mask: bytes


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack each ``text`` plus an EOS token, keyed by ``doc_id``. All tokens contribute to the loss.

    A text is split only if it exceeds a limit on its own. Null or empty text yields just the EOS
    token. Every row is packed, including duplicates and null ids; other columns are ignored. Empty
    input yields no pieces. Ties between pieces are broken by lowest id.
    """
    turn = F.struct(null_to_empty("text"), F.lit(True).alias("bears_loss"))
    examples = docs.select("doc_id", F.lit(0), F.array(turn))
    pieces = _pack_examples(examples, vocabulary, limits)
    return pieces.withColumnRenamed("example_id", "doc_id").drop("part")


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(loss_tokens=1536),
    learned_role: str = "assistant",
) -> DataFrame:
    """Pack instruction data as one example per ``conv_id``, with ``text`` ordered by ``turn``.

    Each turn ends with an EOS token, and contributes to the loss only if its ``role`` is
    ``learned_role``. A new ``part`` starts every ``TURNS_PER_EXAMPLE`` turns and is packed as a
    separate example. Null text is treated as empty, null roles are masked from the loss, and null
    ids or turn numbers are grouped like any other value. Turns with the same number are all kept,
    ordered by text.
    """
    is_loss_turn = F.col("role").eqNullSafe(learned_role).alias("bears_loss")
    flagged_turns = turns.select("conv_id", "turn", null_to_empty("text"), is_loss_turn)
    ranked_turns = rank_all(
        flagged_turns, ["conv_id"], ["turn", "text", "bears_loss"], "place"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "text", "bears_loss")))
    part = F.floor((F.col("place") - 1) / TURNS_PER_EXAMPLE)
    examples = ranked_turns.groupBy("conv_id", part).agg(sorted_turns)
    return _pack_examples(examples, vocabulary, limits).withColumnRenamed(
        "example_id", "conv_id"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and per-piece ``lengths`` and ``loss_masks``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            F.col("pieces.loss_mask").alias("loss_masks"),
        )
    )


def fill_sequences(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Greedily fill one sequence at a time, yielding the indices of the pieces assigned to each.

    ``demands`` has a row per limit and a column per piece. Each piece must fit ``capacity`` on its
    own. Demands are normalized by capacity, and tighter limits get more weight.
    """
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.sum(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining = capacity.copy()
        selected = []
        candidates = unassigned.copy()
        while candidates.any():
            best_idx = int(
                np.where(
                    candidates, (weighted * remaining[:, None]).sum(axis=0), -1
                ).argmax()
            )
            selected.append(best_idx)
            unassigned[best_idx] = False
            remaining -= demands[:, best_idx]
            candidates = unassigned & (demands <= remaining[:, None]).all(axis=0)
        yield selected


def _pack_examples(
    examples: DataFrame, vocabulary: Vocabulary, limits: SequenceLimits
) -> DataFrame:
    """Tokenize and pack rows of (id, part number, list of turns) within each partition."""
    get_vocabulary = cache_per_worker(examples.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in _tokenize_and_split(batch, get_vocabulary(), limits)
        )
        first_id = TaskContext.get().partitionId() << 32
        rows = []
        for sequence_id, sequence in enumerate(_pack_pieces(pieces, limits), first_id):
            offset = 0
            for piece in sequence:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
            if len(rows) >= _PIECES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
                rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    # Sort within partitions so a retried task packs the same sequences regardless of input order.
    return (
        limit_arrow_batch_size(examples)
        .toDF("example_id", "part", "turns")
        .sortWithinPartitions("example_id", "part", F.xxhash64("turns"))
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, vocabulary: Vocabulary, limits: SequenceLimits
) -> Iterator[_Piece]:
    """Tokenize examples and split each into the longest pieces that fit an empty sequence."""
    turn_offsets = sizes_to_offsets(pc.list_value_length(batch["turns"]).to_numpy())
    turns = pc.list_flatten(batch["turns"])
    n_bytes = np.diff(
        sizes_to_offsets(pc.binary_length(turns.field("text")).to_numpy())[turn_offsets]
    )
    keys = list(zip(batch["example_id"].to_pylist(), batch["part"].to_pylist()))

    for span in chunk_by_size(n_bytes, _CHUNK_BYTES):
        chunk_offsets = turn_offsets[span.start : span.stop + 1]
        chunk_turns = turns[chunk_offsets[0] : chunk_offsets[-1]]
        ids, sizes = vocabulary.encode(chunk_turns.field("text"))
        ids = ids.astype("<u4", copy=False)
        is_loss_token = np.repeat(
            chunk_turns.field("bears_loss").to_numpy(zero_copy_only=False), sizes
        )
        token_offsets = sizes_to_offsets(sizes)[
            chunk_offsets - chunk_offsets[0]
        ].tolist()
        for key, start, end in zip(keys[span], token_offsets, token_offsets[1:]):
            pos = start
            while pos < end:
                mask = is_loss_token[pos : min(pos + limits.tokens, end)]
                if np.count_nonzero(mask) > limits.loss_tokens:
                    mask = mask[: np.flatnonzero(mask)[limits.loss_tokens]]
                yield _Piece(
                    *key,
                    n_tokens=end - start,
                    start=pos - start,
                    length=len(mask),
                    n_loss=int(np.count_nonzero(mask)),
                    ids=ids[pos : pos + len(mask)].tobytes(),
                    loss_mask=np.packbits(mask, bitorder="little").tobytes(),
                )
                pos += len(mask)


def _pack_pieces(
    pieces: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Pack a stream of pieces pool by pool, carrying the least full sequences into the next pool."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def pack_pool(pool: list[_Piece]) -> list[list[_Piece]]:
        demands = np.array(
            [[p.length for p in pool], [1] * len(pool), [p.n_loss for p in pool]]
        )
        return [
            [pool[i] for i in indices]
            for indices in fill_sequences(demands * 1.0, capacity)
        ]

    pool = []
    for piece in pieces:
        if piece.length == limits.tokens:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) == POOL_SIZE:
            sorted_sequences = sorted(
                pack_pool(pool), key=lambda sequence: -sum(p.length for p in sequence)
            )
            pool = []
            while len(pool) + len(sorted_sequences[-1]) <= POOL_SIZE // 8:
                pool += sorted_sequences.pop()
            yield from sorted_sequences
    yield from pack_pool(pool)
