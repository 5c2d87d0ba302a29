"""Reassemble records with quoted line breaks from file splits that are read in parallel.

Whether a line starts inside a quoted field depends on all preceding input. A first pass computes
each split's final quote state for both possible initial states (inside or outside a quoted field).
These flags determine each split's actual initial state. Each task then assembles its own lines, and
only fragments of records that cross a split boundary are shuffled. The result does not depend on
where the boundaries fall.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.runtime.scratch import materialize
from lodgelens.runtime.sizing import may_split_files

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_KEYS = ["file", "start"]

Batches = Iterator[pa.RecordBatch]


def read_records(spark: SparkSession, path: str, escape: str) -> DataFrame:
    """Read each ``record`` as bytes, without its trailing line feed.

    ``is_first`` marks the first record of each file. A quote opens a quoted field only if it is the
    field's first character. Inside a quoted field, a quote preceded by ``escape`` is literal and
    any other quote closes the field. An unterminated field extends to the end of the file.
    """
    scan = spark.read.text(path, lineSep="\n")
    lines = scan.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    if not may_split_files(scan, path):
        records = _assemble_records(lines.withColumn("inside", F.lit(False)), escape)
        return records.select("record", "is_first")

    # Split sizes depend on the cores currently available. Pin the splits so that all passes agree.
    lines = DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )
    split_states = materialize(_find_multiline_splits(lines, escape))
    # Safe to broadcast: at most one row per split, smaller than the scan's own list of splits.
    fragments = _assemble_records(
        lines.join(F.broadcast(split_states), _SPLIT_KEYS, "left").fillna(False), escape
    )
    complete = fragments.where(~F.col("is_head") & ~F.col("is_tail")).select(
        "record", "is_first"
    )
    if split_states.isEmpty():
        return complete

    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "record")))[
        "record"
    ]
    merged_record = F.array_join(sorted_fragments.cast("array<string>"), "\n").cast(
        "binary"
    )
    reassembled = (
        fragments.where(F.col("is_head") | F.col("is_tail"))
        .join(F.broadcast(split_states), _SPLIT_KEYS)
        .groupBy(
            "file",
            F.when(F.col("is_head"), F.col("opened_in")).otherwise(F.col("start")),
        )
        .agg(merged_record.alias("record"), F.bool_or("is_first").alias("is_first"))
    )
    return complete.union(materialize(reassembled.select(*complete.columns)))


def _find_multiline_splits(lines: DataFrame, escape: str) -> DataFrame:
    """Find the splits that start or end inside a quoted field.

    If a split starts ``inside`` one, ``opened_in`` is the offset of the split where that record began.
    """

    def summarize_splits(batches: Batches) -> Batches:
        for key, chunks in _group_by_split(batches):
            states, closes_record = [False, True], False
            for chunk in chunks:
                open_after = _compute_quote_states(chunk["line"], states, escape)
                states, closes_record = (
                    open_after[:, -1],
                    closes_record or not open_after[1].all(),
                )
            yield pa.record_batch(
                [[value] for value in (*key, *states, closes_record)], columns
            )

    columns = [*_SPLIT_KEYS, "from_outside", "from_inside", "closes"]
    schema = "file long, start long, from_outside boolean, from_inside boolean, closes boolean"
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A split that opens a field toggles the quote state. If its final state is the same for both
    # initial states, it resets the state first.
    resets_state = F.col("from_outside") == F.col("from_inside")
    flips_at_reset = F.last(
        F.when(resets_state, F.col("flips")), ignorenulls=True
    ).over(preceding)
    opening_split = F.when(~F.col("inside") | F.col("closes"), F.col("start"))
    return (
        lines.mapInArrow(summarize_splits, schema)
        .withColumn("flips", F.count_if("from_outside").over(preceding))
        .withColumn(
            "inside", (F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2 == 1
        )
        .withColumn(
            "opened_in", F.last(opening_split, ignorenulls=True).over(preceding)
        )
        .where(F.col("inside") | F.col("from_outside"))
        .select(*_SPLIT_KEYS, "inside", "opened_in")
    )


def _assemble_records(lines: DataFrame, escape: str) -> DataFrame:
    """Assemble each split's lines into records.

    ``is_head`` marks a record that began in an earlier split, and ``is_tail`` an unterminated one.
    """

    def build_batch(
        key: tuple[int, int],
        records: pa.Array,
        offset: int,
        starts_in_quotes: bool,
        is_tail: bool,
    ) -> pa.RecordBatch:
        is_leading = np.arange(offset, offset + len(records)) == 0
        key_columns = {
            name: np.full(len(records), v) for name, v in zip(_SPLIT_KEYS, key)
        }
        flags = {
            "is_first": is_leading & (key[1] == 0),
            "is_head": is_leading & starts_in_quotes,
        }
        tail_flags = np.full(len(records), is_tail)
        return pa.record_batch(
            {**key_columns, "record": records, **flags, "is_tail": tail_flags}
        )

    def assemble_partition(batches: Batches) -> Batches:
        for key, chunks in _group_by_split(batches):
            n_emitted = 0
            pending = []
            starts_in_quotes = None
            in_quotes = None
            for chunk in chunks:
                if starts_in_quotes is None:
                    starts_in_quotes = in_quotes = chunk["inside"][0].as_py()
                (open_after,) = _compute_quote_states(
                    chunk["line"], [in_quotes], escape
                )
                in_quotes = open_after[-1]
                ends = np.flatnonzero(~open_after) + 1
                if len(ends):
                    records = _concat_lines(
                        [*pending, chunk["line"]], ends + sum(map(len, pending))
                    )
                    yield build_batch(
                        key, records, n_emitted, starts_in_quotes, is_tail=False
                    )
                    n_emitted, pending = n_emitted + len(ends), []
                pending.append(chunk["line"][ends[-1] if len(ends) else 0 :])
            if in_quotes:
                tail = _concat_lines(pending, [sum(map(len, pending))])
                yield build_batch(key, tail, n_emitted, starts_in_quotes, is_tail=True)

    flag_schema = "is_first boolean, is_head boolean, is_tail boolean"
    return lines.mapInArrow(
        assemble_partition, f"file long, start long, record binary, {flag_schema}"
    )


def _concat_lines(lines: list[pa.Array], ends: np.ndarray | list[int]) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(lines)), b"\n"
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[tuple[int, int], Batches]]:
    """A task's lines, split by split."""

    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        files, starts = (batch[name].to_numpy() for name in _SPLIT_KEYS)
        boundaries = np.flatnonzero(np.diff(files) | np.diff(starts)) + 1
        return (batch[a:b] for a, b in pairwise([0, *boundaries, len(batch)]) if a < b)

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: tuple(chunk[name][0].as_py() for name in _SPLIT_KEYS)
    )


def _compute_quote_states(
    lines: pa.Array, initial_states: list[bool], escape: str
) -> np.ndarray:
    """Return whether a quoted field is open after each line, for each of ``initial_states``."""
    if escape == '"':
        quoted = '(?:[^"]|"")*'
        suffix = r'(?:[^"\t][^\t]*)?'
        unclosed = quoted
    else:
        escape_pattern = rf"\x{ord(escape):02x}"
        quoted = f'(?:[^"{escape_pattern}]|{escape_pattern}.)*'
        suffix = r"[^\t]*"
        unclosed = f"{quoted}{escape_pattern}?"
    fields = rf'(?:(?:"{quoted}"{suffix}|[^"\t][^\t]*)?\t)*'
    patterns = (
        f'^{fields}"{unclosed}$',
        rf'^(?:{quoted}"{suffix}\t{fields}")?{unclosed}$',
    )
    opens, stays_open = (
        pc.match_substring_regex(lines, p).to_numpy(False) for p in patterns
    )

    # Apply the toggle and reset logic from ``_find_multiline_splits`` to individual lines.
    flips = np.cumsum(opens)
    flips_at_reset = np.maximum.accumulate(
        np.where(opens == stays_open, flips - opens, -1)
    )
    return (
        flips
        - np.where(
            flips_at_reset < 0, np.array(initial_states)[:, None], flips_at_reset
        )
    ) % 2 == 1
