"""Ad hoc SQL over the rental tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from lodgelens.analyses import hosts
from lodgelens.analyses.calendar import nights_per_listing

# Find the :results cheapest listings per city that are under the nightly :budget and available for
# :nights consecutive nights between :first_day and :last_day. Dates are compared as strings to
# allow predicate pushdown. Each listing's date set is bounded by the range, whatever its room count.
FLEXIBLE_STAY_SQL = """
    WITH open_days AS (
        SELECT listing_id, sort_array(collect_set(try_cast(date AS DATE))) AS days
        FROM calendar
        WHERE available = 'f' AND date >= string(:first_day) AND date <= string(:last_day)
          AND date = string(try_cast(date AS DATE))
        GROUP BY listing_id
    ),
    stays AS (
        SELECT listing_id, filter(
            days, (night, n) -> datediff(get(days, n + :nights - 1), night) = :nights - 1
        ) AS starts
        FROM open_days
    ),
    ranked AS (
        SELECT city, row_number() OVER (PARTITION BY city ORDER BY price, id) AS rank, listing_id,
               array_min(starts) AS first_start, size(starts) AS n_starts,
               price * :nights AS stay_price
        FROM listings JOIN stays ON id = listing_id
        WHERE price > 0 AND price < :budget AND size(starts) > 0
    )
    SELECT * FROM ranked WHERE rank <= :results
"""

SAVED_SEARCHES = {"flexible_stay": FLEXIBLE_STAY_SQL}


def build_analyst_views(
    listings: DataFrame,
    calendar: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the input tables and the views derived from them, keyed by SQL view name."""
    views = {
        "listings": listings,
        "listings_per_host": hosts.listings_per_host(listings),
    }
    if calendar is not None:
        views |= {
            "calendar": calendar,
            "nights_per_listing": nights_per_listing(calendar),
        }
    if reviews is not None:
        # The join is lazy, so it only runs if queried; adaptive query execution handles its skew.
        listing_details = listings.selectExpr(
            "id AS listing_id", "host_id", "city", "price"
        )
        views |= {
            "reviews": reviews,
            "bookings": reviews.join(listing_details, "listing_id"),
        }
    return views


def run_sql(
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``statement``.

    Named markers such as ``:city`` are bound to ``parameters`` after parsing, which prevents SQL
    injection through parameter values.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(views.values())).sparkSession
    return spark.sql(statement, args=dict(parameters or {}))
