"""Queries that recommend alternative listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives import (
    allocation,
    criteria,
    funnel,
    recommender,
    single,
)
from lodgelens.analyses.alternatives.recommender import (
    AMENITY_OVERLAP,
    SimilarityMetric,
    Recommender,
)
from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.functions.pricing import STAY_NIGHTS
from lodgelens.jobs.alternatives import recommend
from lodgelens.plans.occupancy import PEAK_NIGHT
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.tables import ParquetTables

# Default request parameters: up to 10% more expensive, within 10 km, 10 results.
PRICE_PCT = 10
MAX_KM = 10
N_RESULTS = 10


def alternative_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job for the listing with the lowest id on the peak night."""
    tables = ParquetTables(spark, data_dir)
    staged = stage_input_files(tables, "listings", "calendar_days")
    request = (_first_listing_id(tables), PEAK_NIGHT, PRICE_PCT, MAX_KM, N_RESULTS)
    output_path = scratch_path(spark, "alternatives")
    return recommend(
        spark, staged.folder, *request, output_path, dialect=staged.dialect
    )


def alternative_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternatives to the first listing on the peak night, reading the tables directly."""
    tables = ParquetTables(spark, data_dir)
    request = (_first_listing_id(tables), PEAK_NIGHT, PRICE_PCT, MAX_KM, N_RESULTS)
    alternatives = single.find_alternative_listings(
        tables.listings, tables.calendar, *request
    )
    return alternatives.drop("rank")


def anchor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that match the first listing's room type and are under its price ceiling."""
    return _first_listing_candidates(ParquetTables(spark, data_dir)).select(
        "id", "room_type", "price"
    )


def top_by_common_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ``anchor_candidates`` by amenity overlap, regardless of distance."""
    candidates = _first_listing_candidates(ParquetTables(spark, data_dir))
    top_candidates = single.get_top_by_amenity_overlap(candidates, N_RESULTS)
    return top_candidates.select("rank", "id", "number_of_common_amenities")


def alternative_listings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternatives for each request, using its own date, price margin, radius and limit."""
    tables = ParquetTables(spark, data_dir)
    return _recommender(tables, CandidateRules()).answer_in_full(tables.requests)


def alternatives_original_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests with the legacy rules: integer price multiples, anchor not excluded."""
    tables = ParquetTables(spark, data_dir)
    rules = CandidateRules(whole_multiples=True, include_anchor=True)
    return _recommender(tables, rules).answer_in_full(tables.requests)


def alternatives_for_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternatives that are available for three nights from each request's date."""
    tables = ParquetTables(spark, data_dir)
    alternatives = _recommender(tables, CandidateRules(nights=STAY_NIGHTS)).answer(
        tables.requests
    )
    return alternatives.select(
        "request_id",
        "rank",
        F.col("id").alias("listing_id"),
        F.col("likeness").alias("number_of_common_amenities"),
        "distance",
        (F.col("price") * STAY_NIGHTS).alias("stay_price"),
    )


def alternatives_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top candidates by description similarity to the anchor listing."""
    tables = ParquetTables(spark, data_dir)
    alternatives = _recommender(
        tables, CandidateRules(), recommender.DESCRIPTION_SIMILARITY
    ).answer(tables.requests)
    ranking = alternatives.select("request_id", "rank", "id", "likeness")
    return ranking.withColumnsRenamed({"id": "listing_id", "likeness": "similarity"})


def alternatives_for_booked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternatives within 2 km for every listing that is booked on the peak night."""
    tables = ParquetTables(spark, data_dir)
    return recommender.find_alternatives_for_booked(
        tables.listings, tables.calendar, PEAK_NIGHT
    )


def alternative_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates remaining after each recommender filter, per request."""
    tables = ParquetTables(spark, data_dir)
    return funnel.count_candidates(tables.listings, tables.calendar, tables.requests)


def allocate_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate alternatives to requests first come, first served, without double-booking."""
    tables = ParquetTables(spark, data_dir)
    return allocation.allocate_listings(
        _recommender(tables, CandidateRules()), tables.requests
    )


def _recommender(
    tables: ParquetTables,
    rules: CandidateRules,
    metric: SimilarityMetric = AMENITY_OVERLAP,
) -> Recommender:
    calendar = criteria.filter_requested_dates(
        tables.calendar, tables.requests, rules.nights
    )
    return Recommender(tables.listings, calendar, rules, metric)


def _first_listing_id(tables: ParquetTables) -> int:
    return tables.listings.agg(F.min("id")).first()[0]


def _first_listing_candidates(tables: ParquetTables) -> DataFrame:
    return single.get_anchor_candidates(
        tables.listings, _first_listing_id(tables), PRICE_PCT
    )
