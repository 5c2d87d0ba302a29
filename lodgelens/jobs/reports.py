"""The four standard reports, each built from a folder of raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import guests, hosts, market, profile
from lodgelens.functions.parsing import parse_currency
from lodgelens.runtime.scratch import materialize
from lodgelens.sources.tables import RawTables, Dialect


def profile_report(
    spark: SparkSession, input_folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return the distinct count of each listings column and the cities covered."""
    listings = RawTables(spark, input_folder, dialect).text("listings")
    return profile.profile_listings(
        listings.withColumn("price", parse_currency(F.col("price")))
    )


def city_report(
    spark: SparkSession, input_folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return mean prices, review rate, and estimated yearly nights and spending per city."""
    return market.city_market_report(RawTables(spark, input_folder, dialect).listings)


def host_report(
    spark: SparkSession, input_folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return host portfolio statistics and the three highest-earning hosts per city."""
    raw_tables = RawTables(spark, input_folder, dialect)
    listings = raw_tables.listings_with("host_id", "host_name", "city", "price")
    return hosts.build_host_report(listings, raw_tables.calendar)


def guest_report(
    spark: SparkSession, input_folder: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return the three most frequent guests per city and the highest-spending guest overall."""
    raw_tables = RawTables(spark, input_folder, dialect)
    reviews = materialize(
        raw_tables.reviews.select("listing_id", "reviewer_id", "reviewer_name")
    )
    return guests.build_guest_report(reviews, raw_tables.listings_with("city", "price"))
