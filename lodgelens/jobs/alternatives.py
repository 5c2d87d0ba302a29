"""Batch job that recommends alternative listings."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.alternatives.single import find_alternative_listings
from lodgelens.operators.proximity import POSITION
from lodgelens.runtime.folders import Folder
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.tables import RawTables, Dialect
from lodgelens.sources.tsv import write_ranking


def recommend(
    spark: SparkSession,
    input_folder: str,
    listing_id: int,
    date: str,
    margin_pct: int,
    max_km: float,
    top_n: int,
    output: str,
    rules: CandidateRules = CandidateRules(),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write a listing's ``top_n`` alternatives to a single file with a header and return them.

    An unknown listing produces no rows. Fails if ``output`` already exists.
    """
    Folder(spark, output).require_unused()
    raw_tables = RawTables(spark, input_folder, dialect)
    listings = raw_tables.listings_with(
        "name", "room_type", "price", "amenities", *POSITION
    )
    request = (listing_id, date, margin_pct, max_km, top_n)
    ranking = materialize(
        find_alternative_listings(listings, raw_tables.calendar, *request, rules)
    )
    write_ranking(ranking, output)
    return ranking
