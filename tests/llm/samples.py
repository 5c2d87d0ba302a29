"""Synthetic test text: random words built from the syllables of artificial languages."""

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_rows, create_df

SYLLABLES = {
    "de": "sch ung ei ich keit au ö tz".split(),
    "en": "th ing ou wh ea ly ed ble".split(),
    "fr": "eau é ment oi que eux è ç".split(),
}


def words(rng: Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def assert_matches_reference(result: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result, expected_rows)


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
