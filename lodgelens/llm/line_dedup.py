"""Line-level deduplication across documents, to remove notices, signatures, menus and the like."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.rows import (
    ROW_KEY_COLUMNS,
    WHITESPACE,
    null_to_empty,
    build_row_key,
    unwrap_doc,
    wrap_and_join,
)
from lodgelens.operators.joins import lookup_join
from lodgelens.runtime.scratch import materialize, release
from lodgelens.runtime.sizing import ensure_parallelism

# Use two 64-bit hashes, since a single one would have collisions on a large crawl.
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, ``n_lines`` and ``dropped_lines`` (line positions).

    Text is split on line feeds. A line's dedup key is the line trimmed of ASCII whitespace, with
    A-Z lowercased. Lines are dropped if their key has at least ``min_length`` code points and
    occurs in at least ``min_documents`` documents. With ``keep_first``, the lowest ``doc_id``
    containing the key keeps its occurrences. Remaining lines keep their content and order.

    Null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one document,
    as do all rows with a null id, which sort last. Every row is returned, including duplicates.
    Other columns are preserved unless an output column has the same name. Empty input gives empty
    output.

    Only hashes and positions are aggregated, with partial aggregation before the shuffle. Text is
    shuffled once to join with the positions to drop, unless those are small enough to broadcast.
    """
    line_hashes = materialize(_hash_lines(docs, min_length))
    duplicate_hashes = materialize(
        line_hashes.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("first_id"))
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    lines_to_drop = lookup_join(line_hashes, duplicate_hashes, _LINE_HASH_COLUMNS)
    if keep_first:
        lines_to_drop = lines_to_drop.where(
            ~F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
    positions = F.sort_array(F.collect_set("position")).alias("dropped")
    dropped_positions = materialize(
        lines_to_drop.groupBy(*ROW_KEY_COLUMNS).agg(positions)
    )
    release(line_hashes, duplicate_hashes)

    docs_with_lines = wrap_and_join(docs, dropped_positions).withColumns(
        {
            "lines": F.split(null_to_empty("doc.text"), "\n"),
            "dropped": F.coalesce("dropped", F.array().cast("array<int>")),
        }
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return unwrap_doc(
        docs_with_lines,
        kept_text=F.array_join(
            F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        dropped_lines=F.col("dropped"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and dedup key hashes of each trimmed line meeting ``min_length``."""
    texts = ensure_parallelism(
        docs.select("doc_id", *build_row_key(), null_to_empty("text"))
    )
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return (
        texts.select("doc_id", *ROW_KEY_COLUMNS, lines)
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .where(F.length(F.substring("line", 1, min_length)) >= min_length)
        .withColumn("key", _lower_ascii(F.col("line")))
        .withColumns(
            {name: F.xxhash64(F.lit(name), "key") for name in _LINE_HASH_COLUMNS}
        )
        .drop("line", "key")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
