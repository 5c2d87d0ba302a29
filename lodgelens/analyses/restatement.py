"""Revenue restatement: compare revenue at point-in-time prices and at initial scrape prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BOOKED
from lodgelens.functions.parsing import parse_day

_MICROS_PER_DAY = 86_400_000_000
_MAX_DAYS_PER_MONTH = 31


def restate_revenue(
    listings: DataFrame, calendar: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute ``restated = reported + repriced + gained - lost`` per ``city`` and ``month``.

    Each booked calendar row with a valid date counts as one night. ``reported`` uses the price in
    ``listings``; ``restated`` uses the latest scrape as of 00:00 UTC on that date. Timestamp ties
    are broken by the highest ``update_id``, and a removed listing has no price. The difference is
    ``repriced`` if both prices exist, ``gained`` if only the new one does and ``lost`` if only the
    old one does. Nights with neither price are excluded. The city comes from the initial scrape,
    or from the effective update for listings missing from that scrape.

    Both sides are pre-aggregated before the join: bookings by listing and month, prices by listing
    and effective date. This avoids hot keys for listings with many rooms or scrapes.
    """
    month_start = F.unix_date("month")
    start_offset = F.greatest(F.col("from_day") - month_start, F.lit(0))
    end_offset = F.least(F.col("until_day") - month_start, F.lit(_MAX_DAYS_PER_MONTH))
    period_counts = F.slice(
        "nights_by_day", start_offset + 1, end_offset - start_offset
    )
    nights = F.aggregate(period_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    nightly_amounts = {
        "reported": old_price,
        "repriced": new_price - old_price,
        "gained": F.when(old_price.isNull(), new_price),
        "lost": F.when(new_price.isNull(), old_price),
        "restated": new_price,
    }
    return (
        _aggregate_bookings_by_month(calendar)
        .join(_build_price_periods(listings, updates), "id")
        .withColumn("nights", F.when(start_offset < end_offset, nights))
        .where((F.col("nights") > 0) & F.coalesce(old_price, new_price).isNotNull())
        .groupBy("city", "month")
        .agg(
            *(
                F.sum(amount * F.col("nights")).alias(name)
                for name, amount in nightly_amounts.items()
            )
        )
        .fillna(0, list(nightly_amounts))
    )


def _aggregate_bookings_by_month(calendar: DataFrame) -> DataFrame:
    """Return an array of daily booked row counts per listing ``id`` and ``month``."""
    booked_days = (
        calendar.where(F.col("available") == BOOKED)
        .select(F.col("listing_id").alias("id"), parse_day(F.col("date")).alias("date"))
        .select(
            "id",
            F.trunc("date", "month").alias("month"),
            F.dayofmonth("date").alias("day"),
        )
    )
    daily_counts = [
        F.count_if(F.col("day") == day) for day in range(1, _MAX_DAYS_PER_MONTH + 1)
    ]
    return booked_days.groupBy("id", "month").agg(
        F.array(*daily_counts).alias("nights_by_day")
    )


def _build_price_periods(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each listing's city, old price and new price per ``[from_day, until_day)`` interval.

    Bounds are days since the Unix epoch; a null bound is open-ended.
    """
    state = F.struct("city", F.when(~F.col("removed"), F.col("price")).alias("price"))
    daily_updates = updates.groupBy(
        "id", _ceil_to_epoch_day(F.col("scraped_at")).alias("from_day")
    ).agg(F.max_by(state, F.struct("scraped_at", "update_id")).alias("state"))
    initial_snapshot = listings.select("id", F.struct("city", "price").alias("state"))
    window = Window.partitionBy("id").orderBy("from_day")
    initial_state = F.first(F.when(F.col("from_day").isNull(), F.col("state"))).over(
        window
    )
    return initial_snapshot.unionByName(daily_updates, allowMissingColumns=True).select(
        "id",
        "from_day",
        F.lead("from_day").over(window).alias("until_day"),
        F.coalesce(initial_state, "state")["city"].alias("city"),
        initial_state["price"].alias("old_price"),
        F.col("state.price").alias("new_price"),
    )


def _ceil_to_epoch_day(timestamp: Column) -> Column:
    """Return the first UTC epoch day that starts at or after ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return ((micros + F.pmod(-micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
