"""Cleaning and lookup joins for the listings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import blank_to_null
from lodgelens.functions.pricing import nights_per_year
from lodgelens.functions.text import parse_amenities, tokenize
from lodgelens.operators.joins import lookup_join
from lodgelens.sources.tables import LISTING_PARSERS, typed_listings

PASSTHROUGH_COLUMNS = ("id", "host_id", "name", "city", "room_type")


def clean_listings(raw_listings: DataFrame) -> DataFrame:
    """Parse the numeric and list fields of raw listings and estimate nights booked per year.

    ``n_unreadable`` counts non-blank numeric fields that failed to parse, which distinguishes
    malformed scrapes from missing values.
    """
    n_non_blank = sum(
        blank_to_null(F.col(name)).isNotNull().cast("int") for name in LISTING_PARSERS
    )
    n_parsed = sum(F.col(name).isNotNull().cast("int") for name in LISTING_PARSERS)
    return typed_listings(raw_listings.withColumn("n_given", n_non_blank)).select(
        *PASSTHROUGH_COLUMNS,
        *LISTING_PARSERS,
        nights_per_year(F.col("reviews_per_month")).alias("nights_per_year"),
        parse_amenities(blank_to_null(F.col("amenities"))).alias("amenities"),
        tokenize(blank_to_null(F.col("description"))).alias("tokens"),
        (F.col("n_given") - n_parsed).alias("n_unreadable"),
    )


def join_listings(df: DataFrame, listings: DataFrame, *columns: str) -> DataFrame:
    """Inner join the given listing ``columns`` on ``listing_id``, dropping unmatched rows."""
    listing_lookup = listings.select(F.col("id").alias("listing_id"), *columns)
    return lookup_join(df, listing_lookup, ["listing_id"])
