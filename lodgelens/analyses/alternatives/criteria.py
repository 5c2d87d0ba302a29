"""Prepare request criteria and calendar availability for batch joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.calendar import BLOCK_DAYS, get_day_bit, get_day_block
from lodgelens.analyses.listings import join_listings
from lodgelens.functions import pricing
from lodgelens.functions.parsing import parse_day
from lodgelens.operators.proximity import AS_CENTRE, CENTRE, POSITION

# Maximum number of distinct dates to push down to the calendar scan as a filter.
_MAX_PUSHED_DATES = 1000

# Aggregate with one column per period up to this many periods, and one row per period above it.
_MAX_PERIOD_COLUMNS = 32

# Prefix of the period key for an invalid date.
_INVALID_DATE_MARKER = "?"

# Columns that determine which listings are candidates for a request.
MARKET_KEYS = ("room_type", "period")
CRITERIA_COLUMNS = (*MARKET_KEYS, "night", "max_price", *CENTRE, "radius_km")


def filter_requested_dates(
    calendar: DataFrame, requests: DataFrame, nights: int = 1
) -> DataFrame:
    """Filter the calendar to the requested dates using predicate pushdown.

    The calendar is returned unfiltered if more than ``_MAX_PUSHED_DATES`` dates are required.
    """
    start_date = parse_day(F.col("date"))
    later_dates = [
        F.date_add(start_date, offset).cast("string") for offset in range(1, nights)
    ]
    required_dates = (
        requests.select(F.explode(F.array("date", *later_dates))).dropna().distinct()
    )
    dates = [row[0] for row in required_dates.head(_MAX_PUSHED_DATES + 1)]
    return (
        calendar
        if len(dates) > _MAX_PUSHED_DATES
        else calendar.where(F.col("date").isin(dates))
    )


def open_nights(calendar: DataFrame, rules: CandidateRules) -> DataFrame:
    """Build an ``open_nights`` bitmap of valid check-in dates per listing ``id`` and ``period``.

    This gives the spatial join one row per listing and period instead of one per night.
    """
    period, night_bit = _get_period_and_bit(F.col("date"))
    bitmaps = (
        _filter_open_rows(calendar, rules)
        .groupBy(F.col("listing_id").alias("id"), period.alias("period"))
        .agg(F.bit_or(night_bit).alias("open_nights"))
    )
    if rules.nights == 1:
        return bitmaps

    block = F.col("block")
    listing_window = Window.partitionBy("id").orderBy("block")
    is_next_adjacent = F.lead(block).over(listing_window) == block + 1
    next_bitmap = F.when(
        is_next_adjacent, F.lead("open_nights").over(listing_window)
    ).otherwise(0)
    start_mask = _get_stay_start_mask(
        F.col("open_nights"), F.col("following"), rules.nights
    )
    return (
        bitmaps.withColumn("block", F.col("period").try_cast("long"))
        .withColumn("following", next_bitmap)
        .where(block.isNotNull())
        .select("id", "period", start_mask.alias("open_nights"))
    )


def build_availability_calendars(
    calendar: DataFrame, rules: CandidateRules
) -> DataFrame:
    """Build a ``calendar`` map from period to ``open_nights`` bitmap for each listing ``id``.

    Calendars typically have many rows but few distinct dates. In that case each date is parsed
    once, and each listing is shuffled as a single row covering all its periods.
    """
    open_rows = _filter_open_rows(calendar, rules)
    dates = (
        open_rows.select("date").distinct().limit(_MAX_PERIOD_COLUMNS * BLOCK_DAYS + 1)
    )
    encoded_dates = dates.select("date", *_get_period_and_bit(F.col("date"))).toDF(
        "date", "period", "night"
    )
    encoded_dates = encoded_dates.toArrow()
    periods = sorted(set(encoded_dates["period"].to_pylist()))
    if not 0 < len(periods) <= _MAX_PERIOD_COLUMNS:
        calendar_map = F.map_from_entries(
            F.collect_list(F.struct("period", "open_nights"))
        )
        return (
            open_nights(calendar, rules)
            .groupBy("id")
            .agg(calendar_map.alias("calendar"))
        )

    period_columns = {
        period: f"_nights_{index}" for index, period in enumerate(periods)
    }
    bit_exprs = {
        name: F.when(F.col("period") == period, F.col("night")).otherwise(0)
        for period, name in period_columns.items()
    }
    date_lookup = calendar.sparkSession.createDataFrame(encoded_dates).withColumns(
        bit_exprs
    )

    def get_start_mask(period: str) -> Column:
        next_column = (
            None
            if period.startswith(_INVALID_DATE_MARKER)
            else period_columns.get(str(int(period) + 1))
        )
        next_bitmap = F.col(next_column) if next_column else F.lit(0).cast("long")
        return _get_stay_start_mask(
            F.col(period_columns[period]), next_bitmap, rules.nights
        )

    masks_by_period = F.map_from_arrays(
        F.lit(periods), F.array(*map(get_start_mask, periods))
    )
    return (
        open_rows.join(F.broadcast(date_lookup), "date")
        .groupBy(F.col("listing_id").alias("id"))
        .agg(*(F.bit_or(name).alias(name) for name in bit_exprs))
        .select(
            "id",
            F.map_filter(masks_by_period, lambda _, mask: mask != 0).alias("calendar"),
        )
    )


def with_criteria(
    requests: DataFrame, anchors: DataFrame, rules: CandidateRules, *extra_columns: str
) -> DataFrame:
    """Deduplicate requests and add ``CRITERIA_COLUMNS``, dropping those with an unknown anchor."""
    selected_requests = requests.select(
        "request_id", "listing_id", "date", "price_pct", "max_km", "top_n"
    )
    period, night_bit = _get_period_and_bit(F.col("date"))
    max_price = pricing.max_affordable_price(
        F.col("price"), rules.margin(F.col("price_pct"))
    )
    return (
        join_listings(
            selected_requests.distinct(),
            anchors,
            "room_type",
            "price",
            *POSITION,
            *extra_columns,
        )
        .withColumns({"period": period, "night": night_bit, "max_price": max_price})
        .withColumnsRenamed(
            {"price": "anchor_price", "max_km": "radius_km", **AS_CENTRE}
        )
    )


def digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the values in ``columns``."""
    return F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32)


def is_open() -> Column:
    """Check whether a request's ``night`` bit is set in ``open_nights`` for the same period."""
    return F.col("open_nights").bitwiseAND(F.col("night")) != 0


def is_open_and_affordable() -> Column:
    return is_open() & (F.col("price") <= F.col("max_price"))


def _filter_open_rows(calendar: DataFrame, rules: CandidateRules) -> DataFrame:
    is_available = (F.col("available") == rules.flag) & F.col("date").isNotNull()
    return calendar.where(is_available).select("listing_id", "date")


def _get_stay_start_mask(
    bitmap: Column, next_bitmap: Column, stay_length: int
) -> Column:
    """Return a mask of the nights in ``bitmap`` that start ``stay_length`` consecutive open nights.

    A stay may extend into the next period, whose availability is given by ``next_bitmap``.
    """

    def shift_bitmap(days: int) -> Column:
        return F.shiftright(bitmap, days).bitwiseOR(
            F.shiftleft(next_bitmap, BLOCK_DAYS - days)
        )

    return reduce(
        lambda acc, mask: acc.bitwiseAND(mask),
        map(shift_bitmap, range(1, stay_length)),
        bitmap,
    )


def _get_period_and_bit(date: Column) -> tuple[Column, Column]:
    """Return the ``period`` key of a date string and its bit mask within that period.

    Dates are matched as strings, so each invalid date gets its own period.
    """
    epoch_day = F.unix_date(parse_day(date))
    period = F.coalesce(
        get_day_block(epoch_day).cast("string"),
        F.concat(F.lit(_INVALID_DATE_MARKER), date),
    )
    return period, F.coalesce(get_day_bit(epoch_day), F.lit(1))
