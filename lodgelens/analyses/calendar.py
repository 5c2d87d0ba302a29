"""Pre-aggregate the calendar to reduce its size before joining it to other tables.

Despite the column's name, ``available = 't'`` marks a booked night and ``'f'`` an open one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.numbers import bit_mask
from lodgelens.functions.parsing import parse_day

# Valid values of ``available``. All other values are ignored.
BOOKED = "t"
OPEN = "f"

# Number of days per block, counted from 1970-01-01. Each block is stored as a bitmap in a long.
BLOCK_DAYS = 60


def nights_per_listing(calendar: DataFrame, flag: str = BOOKED) -> DataFrame:
    """Count rows matching ``flag`` per listing ``id`` as ``nights``, including duplicates."""
    matching_rows = calendar.where(F.col("available") == flag)
    return matching_rows.groupBy(F.col("listing_id").alias("id")).agg(
        F.count("*").alias("nights")
    )


def with_night_counts(
    listings: DataFrame,
    calendar: DataFrame,
    flag: str = BOOKED,
    date: str | None = None,
) -> DataFrame:
    """Inner join listings to their ``nights`` count for ``flag``, limited to ``date`` if given."""
    if date is not None:
        calendar = calendar.where(F.col("date") == date)
    return listings.join(nights_per_listing(calendar, flag), "id")


def build_day_bitmaps(calendar: DataFrame) -> DataFrame:
    """Build bitmaps of ``observed`` and ``booked`` days per listing ``id`` and ``block``.

    A day is observed if it has a row with a valid date and flag, and booked if any of its rows is
    marked booked. The bitwise OR deduplicates rows before the shuffle, which moves one row per
    60-day block.
    """
    daily_rows = calendar.where(F.col("available").isin(BOOKED, OPEN)).withColumn(
        "day", F.unix_date(parse_day(F.col("date")))
    )
    day_bit = get_day_bit(F.col("day"))
    return (
        daily_rows.groupBy(
            F.col("listing_id").alias("id"), get_day_block(F.col("day")).alias("block")
        )
        .agg(
            F.bit_or(day_bit).alias("observed"),
            F.bit_or(F.when(F.col("available") == BOOKED, day_bit).otherwise(0)).alias(
                "booked"
            ),
        )
        .where(F.col("observed").isNotNull())
    )


def get_day_block(epoch_day: Column) -> Column:
    """Return the block index for a day given as days since 1970-01-01."""
    return F.floor(epoch_day / BLOCK_DAYS)


def get_day_bit(day: Column) -> Column:
    """Return the bit mask for a day within its block."""
    return bit_mask(F.pmod(day, BLOCK_DAYS))


def contains_day(bitmap: Column, day: Column) -> Column:
    """Check whether ``day`` is set in a block's ``bitmap``. The day must belong to that block."""
    return bitmap.bitwiseAND(get_day_bit(day)) != 0


def explode_days(blocks: DataFrame, bitmap: Column) -> DataFrame:
    """Explode each block's ``bitmap`` into one row per ``day`` that is set."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    return (
        blocks.withColumn("day", offsets)
        .where(contains_day(bitmap, F.col("day")))
        .withColumn("day", (F.col("block") * BLOCK_DAYS + F.col("day")).cast("int"))
    )
