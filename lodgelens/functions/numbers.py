"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def bit_mask(bit_index: Column) -> Column:
    """Return a long with only the bit at ``bit_index`` (modulo 64) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
