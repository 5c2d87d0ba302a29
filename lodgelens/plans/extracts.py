"""Simple extracts that filter rows or apply a single column function to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses import hosts, keywords
from lodgelens.analyses.calendar import OPEN
from lodgelens.functions import geo, parsing, pricing, text
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.proximity import POSITION
from lodgelens.plans.occupancy import PEAK_NIGHT
from lodgelens.sources.tables import ParquetTables

NUMERIC_COLUMNS = ("accommodates", "bathrooms", "square_feet", "reviews_per_month")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select listing id, name, price and coordinates, renamed to match the recommendation schema."""
    listings = ParquetTables(spark, data_dir).listings.select(
        "id", "name", "price", *POSITION
    )
    return listings.toDF("listing_id", "listing_name", "price", "lat", "lon")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the neighbourhood mapping that have a non-null neighbourhood."""
    return ParquetTables(spark, data_dir).neighbourhood_map.where(
        F.col("neighbourhood").isNotNull()
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar rows marked available on the peak night."""
    calendar = ParquetTables(spark, data_dir).calendar
    return calendar.where((F.col("date") == PEAK_NIGHT) & (F.col("available") == OPEN))


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts with more than one listing."""
    listing_counts = hosts.listings_per_host(ParquetTables(spark, data_dir).listings)
    return listing_counts.where(F.col("n_listings") > 1).select("host_id", "n_listings")


def filter_contains_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose description contains the term "garden"."""
    documents = keywords.select_described_listings(
        ParquetTables(spark, data_dir).listings, "city"
    )
    has_term = F.array_contains(text.tokenize(F.col("description")), "garden")
    return documents.where(has_term).select("id", "city")


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's nightly, weekly and monthly prices and its fees into whole dollars."""
    currency_columns = (
        "price",
        "weekly_price",
        "monthly_price",
        "security_deposit",
        "cleaning_fee",
    )
    parsed_columns = (
        parsing.parse_currency(F.col(name)).alias(name) for name in currency_columns
    )
    return (
        ParquetTables(spark, data_dir).scraped("listings").select("id", *parsed_columns)
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's ``NUMERIC_COLUMNS`` as numbers."""
    parsed_columns = (
        parsing.parse_decimal(F.col(name)).alias(name) for name in NUMERIC_COLUMNS
    )
    return (
        ParquetTables(spark, data_dir).scraped("listings").select("id", *parsed_columns)
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each listing description."""
    documents = keywords.select_described_listings(
        ParquetTables(spark, data_dir).listings
    )
    return documents.select("id", text.tokenize(F.col("description")).alias("tokens"))


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms of each description, sorted alphabetically."""
    terms = F.sort_array(text.distinct_terms(F.col("tokens")))
    return tokenize(spark, data_dir).select("id", terms.alias("terms"))


def parse_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's amenities into an array."""
    listings = ParquetTables(spark, data_dir).listings
    return listings.select(
        "id", text.parse_amenities(F.col("amenities")).alias("amenities")
    )


def nights_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's booked nights per year."""
    return ParquetTables(spark, data_dir).listings.select(
        "id", _nights().alias("nights_per_year")
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's annual revenue, rounded half up to whole dollars."""
    revenue = pricing.round_half_up(_nights() * F.col("price"))
    return ParquetTables(spark, data_dir).listings.select(
        "id", revenue.alias("takings_per_year")
    )


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing update's distance in km from the listing's original location."""
    coordinates = [
        F.col(name) for name in ("first.latitude", "first.longitude", *POSITION)
    ]
    distance_km = geo.haversine_km(*coordinates).alias("moved_km")
    return _with_first_scrape(spark, data_dir, *POSITION).select(
        "update_id", "id", distance_km
    )


def common_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the original amenities retained in each listing update."""
    amenity_arrays = [
        text.parse_amenities(F.col(name)) for name in ("amenities", "first.amenities")
    ]
    n_retained = text.common_amenities(*amenity_arrays).alias("n_kept")
    return _with_first_scrape(spark, data_dir, "amenities").select(
        "update_id", "id", n_retained
    )


def under_price_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing update's price is below the original price plus 10%."""
    is_under_ceiling = pricing.under_price_ceiling(
        F.col("price"), F.col("first.price"), F.lit(10)
    )
    updates = _with_first_scrape(spark, data_dir, "price")
    return updates.select("update_id", "id", is_under_ceiling.alias("under_ceiling"))


def _nights() -> Column:
    return pricing.nights_per_year(F.col("reviews_per_month"))


def _with_first_scrape(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    updates = tables.listing_updates.where(~F.col("removed")).select(
        "update_id", "id", *columns
    )
    initial_snapshot = tables.listings.select("id", F.struct(*columns).alias("first"))
    return lookup_join(updates.distinct(), initial_snapshot, ["id"])
