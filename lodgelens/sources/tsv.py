"""Read and write TSV files with a header.

Fields containing tabs, line breaks or quotes are quoted, with inner quotes doubled. Backslashes
are literal characters, whitespace is not trimmed, and an empty field is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.sources.records import read_records

# Regexes for the format. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FIELD = rf"(?>{QUOTED_FIELD}(?=\t|\r?\n|\z)|(?:[^\t\r\n]++|\r(?!\n))*+)"
RECORD = rf"{FIELD}(?:\t{FIELD})*+"

ROWS_PER_FILE = 500_000


def read_tsv(
    spark: SparkSession, path: str, multi_line: bool = True, escape: str = '"'
) -> DataFrame:
    """Read a TSV file or folder into string columns named by the header.

    Lines end in LF or CRLF, and blank lines are skipped. Short records are padded with nulls and
    long records are truncated. A quote that does not start its field is literal. ``escape``
    escapes quotes inside quoted fields; pass a backslash for files written with Spark's defaults.
    A header mismatch between files fails the read instead of misaligning columns.

    Files of any size are split across tasks. If no field contains a line break, pass
    ``multi_line=False`` to read in a single scan.
    """
    if len(escape) != 1 or not escape.isascii():
        raise ValueError("the escape must be one ASCII character")
    options = _build_csv_options(escape)
    single_line_df = spark.read.options(**options).csv(
        path, header=True, enforceSchema=False
    )
    if not multi_line or not single_line_df.columns:
        return single_line_df
    header = single_line_df.columns

    # Prepend an empty field, or the parser would strip a leading BOM from its first record.
    fields = [f"field_{i}" for i in range(len(header))]
    schema = ", ".join(f"{field} string" for field in ("front", *fields))
    parsed = F.from_csv(
        F.concat(F.lit("\t"), "text"), F.lit(schema), {**options, "lineSep": "\n"}
    )

    def is_expected_name(name: Column, index: Column) -> Column:
        # Spark adds the column index to empty or duplicate header names.
        return F.lit(header)[index].isin(
            name, F.concat(F.coalesce(name, F.lit("_c")), index)
        )

    header_matches = F.forall(
        F.transform(F.array(*fields), is_expected_name), lambda x: x
    )
    header_error = F.raise_error(
        F.lit(f"the files in {path} do not all have the same header")
    )
    record = F.col("record")
    length = F.length(record) - F.endswith(record.cast("string"), F.lit("\r")).cast(
        "int"
    )
    return (
        read_records(spark, path, escape)
        .select("is_first", F.substring(record, 1, length).cast("string").alias("text"))
        .where(F.col("is_first") | (F.col("text") != ""))
        # Expand the struct with a generator so that filters do not reparse each record.
        .select("is_first", F.inline(F.array(parsed)))
        .where(
            F.when(~F.col("is_first"), True)
            .when(header_matches, False)
            .otherwise(header_error)
        )
        .select(*fields)
        .toDF(*header)
    )


def write_tsv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, escape: str = '"'
) -> None:
    """Write a folder of TSV files, each with a header. Fails if ``path`` exists."""
    df.write.options(**_build_csv_options(escape), maxRecordsPerFile=rows_per_file).csv(
        path,
        mode="errorifexists",
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write a top-k result as one file with a header, in ``rank`` order, omitting that column."""
    write_tsv(_sort_by_rank(ranking).drop("rank"), path, rows_per_file=0)


def write_ranking_lines(ranking: DataFrame, path: str, *columns: str) -> None:
    """Write ``columns`` of a top-k result as one headerless, unquoted file, in ``rank`` order."""
    lines = _sort_by_rank(ranking).select(F.concat_ws("\t", *columns))
    lines.write.mode("errorifexists").text(path)


def _sort_by_rank(ranking: DataFrame) -> DataFrame:
    return ranking.repartition(1).sortWithinPartitions("rank")


def _build_csv_options(escape: str) -> dict[str, str]:
    return {
        "sep": "\t",
        "quote": '"',
        "escape": escape,
        "charToEscapeQuoteEscaping": escape,
    }
