"""Parse scraped strings into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats.
DOLLARS_PATTERN = r"^\$([0-9][0-9,]*)"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def parse_currency(text: Column) -> Column:
    """Parse a USD amount to whole dollars, truncating cents: ``$1,251.99`` becomes 1251."""
    return F.replace(F.regexp_extract(text, DOLLARS_PATTERN, 1), F.lit(",")).try_cast(
        "long"
    )


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal. ``NaN``, ``1e3``, ``1,25`` and whitespace-padded values return null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def parse_latitude(text: Column) -> Column:
    """Parse a latitude in plain decimal degrees within [-90, 90]."""
    return _parse_degrees(text, 90)


def parse_longitude(text: Column) -> Column:
    """Parse a longitude in plain decimal degrees within [-180, 180]."""
    return _parse_degrees(text, 180)


def parse_id(text: Column) -> Column:
    """Parse an ID that contains only ASCII digits and fits in a long."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("long"))


def parse_day(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a date with ``parse_day`` and truncate it to the first day of the month."""
    return F.trunc(parse_day(text), "month")


def _parse_degrees(text: Column, limit: int) -> Column:
    value = parse_decimal(text)
    return F.when(F.abs(value) <= limit, value)
