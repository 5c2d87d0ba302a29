"""Price and demand calculations."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.functions.numbers import clamp

# Assumptions behind the demand estimates: the share of stays that get a review, and the length
# of a typical stay.
REVIEW_SHARE = 0.7
STAY_NIGHTS = 3

_MAX_LONG = 2**63 - 1

_RATE_SCALE = 10**15
# At or above this rate, a single listing's nights per year overflow a long.
_RATE_OVERFLOW_THRESHOLD = 1e18


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties towards positive infinity."""
    return F.floor(value + 0.5)


def nights_per_year(
    reviews_per_month: Column, review_share: float = REVIEW_SHARE, stay_nights: int = 1
) -> Column:
    """Estimate booked nights per year from the monthly review rate, treating null as zero."""
    return F.coalesce(reviews_per_month, F.lit(0.0)) / review_share * 12 * stay_nights


def rate_units(reviews_per_month: Column) -> Column:
    """Convert a review rate to a fixed-point integer (scale 15) for exact sums. Null becomes 0."""
    rate = clamp(
        F.coalesce(reviews_per_month, F.lit(0.0)),
        -_RATE_OVERFLOW_THRESHOLD,
        _RATE_OVERFLOW_THRESHOLD,
    )
    decimal_rate = rate.cast("decimal(34,15)")
    # Scale the integer and remainder separately to stay within the maximum decimal precision.
    rounded_rate = decimal_rate.cast("decimal(19,0)")
    scaled_remainder = (
        (decimal_rate - rounded_rate).cast("decimal(16,15)") * _RATE_SCALE
    ).cast("decimal(16,0)")
    return (rounded_rate * _RATE_SCALE + scaled_remainder).cast("decimal(38,0)")


def round_nights_per_year(total_units: Column) -> Column:
    """Compute ``nights_per_year`` from summed ``rate_units``, rounded exactly to an integer.

    Ties round towards positive infinity. The result is clamped to the range of a long.
    """
    factor = 12 / Fraction(str(REVIEW_SHARE)) / _RATE_SCALE
    limit = Decimal(int(_RATE_OVERFLOW_THRESHOLD) * _RATE_SCALE)
    doubled_numerator = clamp(total_units, limit.copy_negate(), limit) * (
        2 * factor.numerator
    )
    dividend = doubled_numerator + factor.denominator
    divisor = 2 * factor.denominator
    nights = (dividend - F.pmod(dividend, divisor)) / divisor
    return clamp(nights, -_MAX_LONG - 1, _MAX_LONG).cast("long")


def max_affordable_price(anchor_price: Column, margin_pct: Column) -> Column:
    """Return the highest integer price strictly below ``anchor_price`` plus ``margin_pct`` percent.

    Returns -1 if no non-negative price qualifies. Uses decimal arithmetic because
    ``110 < 100 * 1.1`` is true in floating point.
    """
    ceiling = (
        anchor_price.cast("decimal(19,0)")
        * (margin_pct.cast("decimal(10,0)") + 100)
        / 100
    )
    max_price = clamp(F.ceil(ceiling) - 1, -1, _MAX_LONG)
    return F.when(ceiling.isNotNull(), max_price.cast("long"))


def under_price_ceiling(
    price: Column, anchor_price: Column, margin_pct: Column
) -> Column:
    """Check whether ``price`` is strictly below ``anchor_price`` plus ``margin_pct`` percent."""
    return price <= max_affordable_price(anchor_price, margin_pct)


def whole_hundreds(margin_pct: Column) -> Column:
    """Truncate a percentage towards zero to a multiple of 100."""
    return margin_pct - margin_pct % 100
