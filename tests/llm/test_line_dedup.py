"""Tests for cross-document line deduplication."""

from lodgelens.llm import definitions, queries
from lodgelens.llm.line_dedup import drop_duplicate_lines
from tests.comparison import assert_same_rows, create_df
from tests.llm.samples import assert_matches_reference, documents


def run_line_dedup(docs, **kwargs):
    result = drop_duplicate_lines(docs, **kwargs)
    return result.select("doc_id", "kept_text", "n_lines", "dropped_lines")


def test_query_matches_reference_sql(spark_at_scale, data_dir):
    result = queries.deduplicated_lines(spark_at_scale, data_dir)
    assert_matches_reference(result, data_dir, definitions.DEDUPLICATED_LINES_SQL)


def test_dedup_keys_normalize_ascii_only_and_count_code_points(spark):
    nine_emoji = "\U0001f33f" * 9
    first_text = f"All rights kept\nshort\nÉcole du soir\n{nine_emoji}\nAll rights kept"
    second_text = (
        f"\x0b ALL RIGHTS KEPT\r\nshort\nécole du soir\n{nine_emoji}\nÉCOLE DU SOIR\n"
    )
    second_text += "\xa0all rights kept\n"
    assert_same_rows(
        run_line_dedup(documents(spark, [(2, second_text), (1, first_text)])),
        [
            (1, first_text, 5, []),
            (
                2,
                f"short\nécole du soir\n{nine_emoji}\n\xa0all rights kept\n",
                7,
                [0, 4],
            ),
        ],
    )


def test_threshold_counts_documents_not_line_occurrences(spark):
    rows = [
        (1, "twice in one\ntwice in one\nin all three"),
        (2, "twice in one\nin all three"),
    ]
    docs = documents(spark, [*rows, (3, "in all three")])
    assert_same_rows(
        run_line_dedup(docs, min_documents=3, keep_first=False),
        [
            (1, "twice in one\ntwice in one", 3, [2]),
            (2, "twice in one", 2, [1]),
            (3, "", 1, [0]),
        ],
    )


def test_handles_nulls_and_duplicate_rows(spark_at_scale):
    line = "a shared line"
    null_id_line = "only without id"
    rows = [
        (None, f"{line}\n{null_id_line}"),
        (None, null_id_line),
        (0, line),
        (0, line),
    ]
    rows += [(5, line), (5, f"x\n{line}")]
    assert_same_rows(
        run_line_dedup(documents(spark_at_scale, [*rows, (6, None), (7, "")])),
        [
            (None, null_id_line, 2, [0]),
            (None, null_id_line, 1, []),
            (0, line, 1, []),
            (0, line, 1, []),
        ]
        + [(5, "", 1, [0]), (5, "x", 2, [1]), (6, "", 1, []), (7, "", 1, [])],
    )


def test_deduplicates_long_text_without_truncation(spark):
    lines = [f"line number {i}" for i in range(100_000)]
    docs = documents(spark, [(1, "\n".join(lines[1::2])), (2, "\n".join(lines))])
    assert run_line_dedup(docs).where("doc_id = 2").first().kept_text == "\n".join(
        lines[::2]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    schema = "doc_id long, text string, lines int, doc int, row_id int, `a.b` int, n_lines string"
    docs = create_df(spark, [(1, "x", 2, 3, 4, 5, "old")], schema)
    assert_same_rows(drop_duplicate_lines(docs), [(1, "x", 2, 3, 4, 5, "x", 1, [])])
    assert drop_duplicate_lines(docs.limit(0)).isEmpty()
