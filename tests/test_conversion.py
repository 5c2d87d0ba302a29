"""Conversion preserves backslash-escaped input and reports matching control totals."""

from itertools import product
from zlib import crc32

import pytest

from lodgelens import cli
from lodgelens.sources.tables import TEXT_TABLES
from tests.comparison import assert_same_rows


def compute_column_stats(table, column, values):
    non_empty = [value for value in values if value]
    checksum = sum(crc32(text.encode()) for text in non_empty)
    return (
        table,
        column,
        len(values),
        len(values) - len(non_empty),
        sum(map(len, non_empty)),
        checksum,
    )


def test_convert_preserves_quotes_tabs_and_backslashes_on_rerun(spark, tmp_path):
    def escape_field(text):
        escaped = text.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if '"' in text or "\t" in text else text

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('é\\"\t ', repeat=length)
    ] * 2
    for table in TEXT_TABLES:
        lines = (
            [f"07\t{escape_field(text)}\n" for text in texts]
            if table == "reviews"
            else []
        )
        (tmp_path / f"{table}.tsv").write_text("".join(["id\ttext\n", *lines]), "utf-8")

    for run in ("first", "again"):
        dialect_args = ["--escape", "\\", "--single-line", *TEXT_TABLES]
        cli.main(
            ["convert", str(tmp_path), "--save", str(tmp_path / run), *dialect_args]
        )
    converted_df = spark.read.parquet(str(tmp_path / "converted" / "reviews")).select(
        "id", "text"
    )
    assert_same_rows(converted_df, [("07", text or None) for text in texts])
    expected = [
        compute_column_stats(table, column, values if table == "reviews" else [])
        for table in TEXT_TABLES
        for column, values in (("id", ["07"] * len(texts)), ("text", texts))
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "again")), expected)


def test_convert_writes_nothing_when_input_table_is_missing(spark, tmp_path):
    (tmp_path / "listings.tsv").write_text("id\n1\n")
    with pytest.raises(SystemExit, match="calendar_days"):
        cli.main(["convert", str(tmp_path)])
    assert not (tmp_path / "converted").exists()
