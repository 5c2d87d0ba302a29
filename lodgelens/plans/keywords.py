"""Keyword and term frequency queries on descriptions and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import keywords
from lodgelens.jobs import keywords as keyword_jobs
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources.tables import ParquetTables
from lodgelens.sources.tsv import read_tsv, write_tsv

SEARCH_TERMS = ("quiet", "garden", "wi-fi")


def listing_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword job for the listing with the longest description."""
    tables = ParquetTables(spark, data_dir)
    input_dir = stage_input_files(tables, "listings").folder
    output_path = scratch_path(spark, "keywords")
    return keyword_jobs.for_listing(
        spark, input_dir, _longest_description_id(tables), output_path
    )


def neighbourhood_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword job for the largest neighbourhood against the listing corpus."""
    tables = ParquetTables(spark, data_dir)
    input_dir = _stage_listings_and_map(tables)
    output_path = scratch_path(spark, "keywords")
    return keyword_jobs.for_neighbourhood(
        spark, input_dir, _largest_neighbourhood(tables), output_path
    )


def neighbourhood_corpus_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword job for the largest neighbourhood against the neighbourhood corpus."""
    tables = ParquetTables(spark, data_dir)
    input_dir = _stage_listings_and_map(tables)
    output_path = scratch_path(spark, "keywords")
    return keyword_jobs.among_neighbourhoods(
        spark, input_dir, _largest_neighbourhood(tables), output_path
    )


def listing_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms of the longest description, reading the tables directly."""
    tables = ParquetTables(spark, data_dir)
    return keywords.extract_listing_keywords(
        tables.listings, _longest_description_id(tables)
    ).drop("rank")


def neighbourhood_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest neighbourhood's top 100 terms, scored against the listing corpus.

    Reads the tables directly instead of staging input files.
    """
    tables = ParquetTables(spark, data_dir)
    mapping = tables.neighbourhood_map
    name = _largest_neighbourhood(tables)
    return keywords.extract_neighbourhood_keywords(tables.listings, mapping, name).drop(
        "rank"
    )


def neighbourhood_corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest neighbourhood's top 100 terms, scored against the neighbourhood corpus.

    Reads the tables directly instead of staging input files.
    """
    tables = ParquetTables(spark, data_dir)
    mapping = tables.neighbourhood_map
    name = _largest_neighbourhood(tables)
    return keywords.extract_neighbourhood_corpus_keywords(
        tables.listings, mapping, name
    ).drop("rank")


def all_listing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's top 100 terms to TSV files and read them back."""
    ranking = keywords.extract_listing_keywords(ParquetTables(spark, data_dir).listings)
    output_path = scratch_path(spark, "keywords")
    write_tsv(ranking, output_path)
    reloaded = read_tsv(spark, output_path, multi_line=False)
    return reloaded.select(
        *(F.col(field.name).cast(field.dataType) for field in ranking.schema)
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's top three terms, for display as tags."""
    return keywords.extract_listing_keywords(
        ParquetTables(spark, data_dir).listings, k=3
    )


def all_neighbourhood_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's top 100 terms, scored against the listing corpus."""
    tables = ParquetTables(spark, data_dir)
    return keywords.extract_neighbourhood_keywords(
        tables.listings, tables.neighbourhood_map
    )


def all_neighbourhood_corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's top 100 terms, scored against the neighbourhood corpus."""
    tables = ParquetTables(spark, data_dir)
    return keywords.extract_neighbourhood_corpus_keywords(
        tables.listings, tables.neighbourhood_map
    )


def polygon_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms per neighbourhood polygon, assigning listings by coordinates."""
    tables = ParquetTables(spark, data_dir)
    return keywords.extract_neighbourhood_keywords_by_polygon(
        tables.listings, tables.polygons
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive terms in each listing's reviews."""
    return keywords.extract_review_keywords(ParquetTables(spark, data_dir).reviews)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.2% of all review text, with approximate counts."""
    return keywords.find_frequent_review_terms(ParquetTables(spark, data_dir).reviews)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose description contains all ``SEARCH_TERMS``, ranked within each city."""
    return keywords.search(ParquetTables(spark, data_dir).listings, SEARCH_TERMS)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and frequency of each term in each description."""
    return keywords.compute_term_frequency(ParquetTables(spark, data_dir).listings)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each description term."""
    return keywords.compute_document_frequency(ParquetTables(spark, data_dir).listings)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with a non-empty description."""
    listings = ParquetTables(spark, data_dir).listings
    return listings.agg(F.count_if(F.col("description") != "").alias("n_documents"))


def neighbourhood_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each neighbourhood's descriptions into one bag of words."""
    tables = ParquetTables(spark, data_dir)
    return keywords.build_neighbourhood_documents(
        tables.listings, tables.neighbourhood_map
    )


def _stage_listings_and_map(tables: ParquetTables) -> str:
    return stage_input_files(tables, "listings", "neighbourhood_map").folder


def _longest_description_id(tables: ParquetTables) -> int:
    lengths = tables.listings.select("id", F.length("description").alias("length"))
    longest = lengths.orderBy(F.desc_nulls_last("length"), "id").first()
    return longest.id if longest else 0


def _largest_neighbourhood(tables: ParquetTables) -> str:
    mapped_listings = tables.neighbourhood_map.where(F.col("neighbourhood") != "")
    listing_counts = mapped_listings.groupBy("neighbourhood").count()
    largest = listing_counts.orderBy(F.desc("count"), "neighbourhood").first()
    return largest.neighbourhood if largest else ""
