"""Examples of ad hoc SQL with bound parameters."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.analyses.sql import FLEXIBLE_STAY_SQL, build_analyst_views, run_sql
from lodgelens.sources.tables import ParquetTables

INCOME_BY_ROOM_TYPE = """
    SELECT city, room_type, count(*) AS n_listings,
           coalesce(sum(nights), 0) AS nights, coalesce(sum(price * nights), 0) AS income
    FROM listings LEFT JOIN nights_per_listing USING (id)
    WHERE city = :city
    GROUP BY city, room_type
"""

NIGHTS_WITH_LARGE_HOSTS = """
    WITH host_nights AS (
        SELECT city, host_id, sum(nights) AS nights
        FROM listings JOIN nights_per_listing USING (id)
        GROUP BY city, host_id
    )
    SELECT city, sum(nights) AS nights,
           sum(if(n_listings >= :min_listings, nights, 0)) AS nights_with_large_hosts
    FROM host_nights JOIN listings_per_host USING (host_id)
    GROUP BY city
"""


def city_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked nights and income per room type for one city.

    Uses the first city whose name contains an apostrophe, if any, to exercise parameter binding:
    interpolating that name would break the SQL.
    """
    tables = ParquetTables(spark, data_dir)
    city_with_apostrophe = F.when(F.col("city").contains("'"), F.col("city"))
    city = tables.listings.agg(
        F.coalesce(F.min(city_with_apostrophe), F.min("city"))
    ).first()[0]
    views = build_analyst_views(tables.listings, tables.calendar)
    return run_sql(views, INCOME_BY_ROOM_TYPE, {"city": city})


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked nights per city, in total and for hosts with at least five listings."""
    tables = ParquetTables(spark, data_dir)
    views = build_analyst_views(tables.listings, tables.calendar)
    return run_sql(views, NIGHTS_WITH_LARGE_HOSTS, {"min_listings": 5})


def flexible_stay_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's 10 cheapest listings under $110.50 for any five nights around New Year."""
    tables = ParquetTables(spark, data_dir)
    parameters = {
        "first_day": date(2016, 12, 19),
        "last_day": date(2017, 1, 8),
        "nights": 5,
        "budget": Decimal("110.5"),
        "results": 10,
    }
    return run_sql(
        build_analyst_views(tables.listings, tables.calendar),
        FLEXIBLE_STAY_SQL,
        parameters,
    )
