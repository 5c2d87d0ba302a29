"""Queries that round-trip a table through one of the supported file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import guests, keywords
from lodgelens.operators.ranking import top_k
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime.scratch import scratch_path
from lodgelens.sources import geojson, tsv
from lodgelens.sources.tables import ParquetTables


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all listing columns from staged TSV files."""
    return stage_input_files(ParquetTables(spark, data_dir), "listings").text(
        "listings"
    )


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all features from the parseable boundary files, regardless of geometry type."""
    staged = stage_input_files(ParquetTables(spark, data_dir), "boundary_files")
    return geojson.features(staged.scraped("boundary_files")).drop("coordinates")


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bookings to TSV files and read them back as strings."""
    tables = ParquetTables(spark, data_dir)
    output_path = scratch_path(spark, "bookings")
    tsv.write_tsv(guests.bookings(tables.reviews, tables.listings), output_path)
    return tsv.read_tsv(spark, output_path)


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stop word list as text and read its lines back.

    The list holds the top 100 description terms by document frequency, with their counts.
    """
    terms = keywords.build_listing_vocabulary(
        ParquetTables(spark, data_dir).listings
    ).terms
    output_path = scratch_path(spark, "stop-list")
    tsv.write_ranking_lines(
        top_k(terms, [], [F.desc("df"), "term"], 100), output_path, "term", "df"
    )
    return spark.read.text(output_path).toDF("line")
