"""Helpers for document DataFrames that may contain extra columns, nulls and duplicate rows.

Operators compute narrow results from ``doc_id`` and ``text`` only, then join them back to the
documents on ``ROW_KEY_COLUMNS``. Rows with the same id and text share a key and get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.numbers import bit_mask
from lodgelens.runtime.sizing import fits_broadcast

ROW_KEY_COLUMNS = ["row_id", "row_hash"]

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# Number of 64-bit words in the ``prefilter_by_bitmap`` bitmap. Caps the broadcast at 16 MiB.
_BITMAP_WORDS = 2**20


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def build_row_key() -> list[Column]:
    """Return the expressions for ``ROW_KEY_COLUMNS``, which are never null."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id.isNull(), null_to_empty("text")).alias("row_hash"),
    ]


def as_build_side(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits, else a shuffle hash join, to avoid sorting the texts."""
    return df.hint("broadcast" if fits_broadcast(df) else "shuffle_hash")


def prefilter_by_bitmap(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``row_hash`` may be in ``keys``, without shuffling ``df``.

    Membership is tested against a fixed-size bitmap, so the false positive rate rises as it fills.
    """
    word = F.shiftright("row_hash", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    bit = bit_mask(F.col("row_hash").bitwiseAND(63))
    bitmap = keys.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    joined = df.select("*", word).join(F.broadcast(bitmap), "word")
    return joined.where(F.col("bits").bitwiseAND(bit) != 0).select(*df.columns)


def wrap_and_join(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each row of ``docs`` in a ``doc`` struct and left join ``results`` on the row key.

    The struct prevents name collisions between the document columns and any other columns.
    """
    wrapped = docs.select(F.struct("*").alias("doc"), *build_row_key())
    return wrapped.join(as_build_side(results), ROW_KEY_COLUMNS, "left")


def unwrap_doc(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append ``results``, replacing columns of the same name."""
    fields = wrapped.schema["doc"].dataType.names
    doc_columns = [
        F.col("doc")[name].alias(name) for name in fields if name.lower() not in results
    ]
    computed = wrapped.select(
        "doc", *(column.alias(name) for name, column in results.items())
    )
    return computed.select(*doc_columns, *results)


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled ids, sampled by hash.

    Null ids and labels are dropped, and an id with several labels gets the maximum. The sampled
    labels, bounded by ``max_examples``, are broadcast to avoid shuffling the texts.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sample_key = uniform(F.lit("examples"), "doc_id")
    # Downsample first to keep the sort small regardless of the number of labels.
    fraction = 2 * max_examples / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.where(sample_key < fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", null_to_empty("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")
