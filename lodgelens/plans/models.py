"""Queries that train a model and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgelens.models.holdout import with_held_out
from lodgelens.models.neighbourhood import predict_neighbourhoods
from lodgelens.models.next_stay import recommend_next_stays
from lodgelens.models.occupancy import forecast_occupancy
from lodgelens.models.price import predict_prices
from lodgelens.models.room_type import predict_room_types
from lodgelens.models.segments import segment_listings
from lodgelens.models.topics import neighbourhood_topics
from lodgelens.sources.tables import ParquetTables

# Reviews and calendar rows from these dates onward are held out for model evaluation.
REVIEWS_CUTOFF = date(2016, 10, 1)
CALENDAR_CUTOFF = date(2017, 1, 15)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair nightly price for every listing, including those with unparseable prices."""
    return predict_prices(with_held_out(ParquetTables(spark, data_dir).listings))


def room_type_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict room types from descriptions to impute missing values and detect wrong labels."""
    return predict_room_types(with_held_out(ParquetTables(spark, data_dir).listings))


def fill_missing_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a neighbourhood for every listing with coordinates, training on mapped listings."""
    tables = ParquetTables(spark, data_dir)
    return predict_neighbourhoods(
        with_held_out(tables.listings), tables.neighbourhood_map
    )


def guest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new listings to each guest who has stayed in at least three."""
    tables = ParquetTables(spark, data_dir)
    return recommend_next_stays(tables.reviews, tables.listings, REVIEWS_CUTOFF)


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual occupancy per listing for the four weeks from the cutoff."""
    tables = ParquetTables(spark, data_dir)
    return forecast_occupancy(tables.listings, tables.calendar, CALENDAR_CUTOFF)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight segments by price, size, amenities and demand."""
    return segment_listings(ParquetTables(spark, data_dir).listings)


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eight topics from descriptions, with their terms and weights per neighbourhood."""
    tables = ParquetTables(spark, data_dir)
    return neighbourhood_topics(tables.listings, tables.neighbourhood_map)
