"""Split raw review files into records and validate each record.

Spark's CSV reader cannot do this exactly: it assumes one line separator per file, rewrites line
breaks inside quoted fields, and does not distinguish missing fields from empty ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import blank_to_null, parse_day, parse_id
from lodgelens.sources.tsv import FIELD, QUOTED_FIELD, RECORD

# The fields of a record, in file order.
FILE_FIELDS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

REVIEW_SCHEMA = "id long, listing_id long, date date, reviewer_id long, reviewer_name string, comments string"
REVIEW_COLUMNS = (
    "id",
    "listing_id",
    "date",
    "reviewer_id",
    "reviewer_name",
    "comments",
)
QUARANTINE_SCHEMA = "file_name string, record_no int, record string, reason string"

_PARSERS = {
    "listing_id": parse_id,
    "id": parse_id,
    "date": parse_day,
    "reviewer_id": parse_id,
}


def validate_records(files: DataFrame) -> DataFrame:
    """Return one validated row per record in ``content``, skipping headers and blank lines.

    Valid records populate the ``REVIEW_SCHEMA`` columns and invalid records populate the
    ``QUARANTINE_SCHEMA`` columns; the rest are null. Deduplicating the result therefore removes
    duplicate reviews but keeps every rejected record. Also supports streaming DataFrames.
    """
    records = F.posexplode(
        F.regexp_extract_all("content", F.lit(rf"({RECORD})(?:\r?\n|\z)"))
    )
    fields = F.regexp_extract_all(
        F.concat("record", F.lit("\t")), F.lit(rf"({FIELD})\t")
    )
    raw_cols = {
        name: _unquote(F.get("fields", i)) for i, name in enumerate(FILE_FIELDS)
    }

    reason = F.when(F.size("fields") != len(FILE_FIELDS), "wrong number of fields")
    for name in _PARSERS:
        reason = reason.when(F.col(name).isNull(), f"unreadable {name}")
    is_valid = F.col("reason").isNull()

    return (
        files.select("file_name", records.alias("record_no", "record"))
        .where((F.col("record_no") > 0) & (F.col("record") != ""))
        .withColumn("fields", fields)
        .withColumns(raw_cols)
        .withColumns(
            {name: _PARSERS.get(name, blank_to_null)(F.col(name)) for name in raw_cols}
        )
        .withColumn("reason", reason)
        .select(
            *_null_unless(is_valid, *REVIEW_COLUMNS),
            *_null_unless(~is_valid, "file_name", "record_no", "record"),
            "reason",
        )
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"^{QUOTED_FIELD}\z"), unescaped).otherwise(field)


def _null_unless(condition: Column, *columns: str) -> list[Column]:
    return [F.when(condition, F.col(name)).alias(name) for name in columns]
