"""Keyword extraction jobs.

Each job writes a single file of ``term<TAB>score`` lines in rank order and returns the ranking. An
unknown listing or neighbourhood produces an empty file. Jobs fail if ``output`` already exists.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses import keywords
from lodgelens.runtime.folders import Folder
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.tables import RawTables, Dialect
from lodgelens.sources.tsv import write_ranking_lines


def for_listing(
    spark: SparkSession,
    input_folder: str,
    listing_id: int,
    output: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Extract a listing's keywords, using all listings as the corpus."""
    listings = _check_output_and_read_descriptions(
        RawTables(spark, input_folder, dialect), output
    )
    return _write_ranking(
        keywords.extract_listing_keywords(listings, listing_id), output
    )


def for_neighbourhood(
    spark: SparkSession,
    input_folder: str,
    name: str,
    output: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Extract a neighbourhood's keywords, using all listings as the corpus."""
    raw_tables = RawTables(spark, input_folder, dialect)
    input_dfs = (
        _check_output_and_read_descriptions(raw_tables, output),
        raw_tables.neighbourhood_map,
    )
    return _write_ranking(
        keywords.extract_neighbourhood_keywords(*input_dfs, name), output
    )


def among_neighbourhoods(
    spark: SparkSession,
    input_folder: str,
    name: str,
    output: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Extract a neighbourhood's keywords, using the neighbourhoods as the corpus."""
    raw_tables = RawTables(spark, input_folder, dialect)
    input_dfs = (
        _check_output_and_read_descriptions(raw_tables, output),
        raw_tables.neighbourhood_map,
    )
    return _write_ranking(
        keywords.extract_neighbourhood_corpus_keywords(*input_dfs, name), output
    )


def _check_output_and_read_descriptions(
    raw_tables: RawTables, output: str
) -> DataFrame:
    """Fail fast if ``output`` already exists, then read the listing descriptions."""
    Folder(raw_tables.spark, output).require_unused()
    return raw_tables.listings_with("description")


def _write_ranking(ranking: DataFrame, output: str) -> DataFrame:
    ranking = materialize(ranking)
    write_ranking_lines(ranking, output, "term", "score")
    return ranking
