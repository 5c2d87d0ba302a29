"""Candidate rules and helpers shared by single-anchor and batch searches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import BLOCK_DAYS, OPEN
from lodgelens.functions import pricing, text
from lodgelens.functions.parsing import blank_to_null


@dataclass(frozen=True)
class CandidateRules:
    """Configuration for the candidate filters.

    ``flag`` is the calendar value that marks an open night, and ``nights`` is the number of
    consecutive open nights required. ``whole_multiples`` truncates the percentage margin to a
    multiple of 100. ``include_anchor`` allows the anchor to be returned as its own alternative.
    """

    flag: str = OPEN
    nights: int = 1
    whole_multiples: bool = False
    include_anchor: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.nights <= BLOCK_DAYS:
            raise ValueError(f"a stay must last from 1 to {BLOCK_DAYS} nights")

    def margin(self, price_pct: Column) -> Column:
        return pricing.whole_hundreds(price_pct) if self.whole_multiples else price_pct

    def admits(self, candidate_id: Column, anchor_id: Column) -> Column:
        return F.lit(True) if self.include_anchor else candidate_id != anchor_id


def parse_amenities(column: str = "amenities") -> Column:
    """Parse amenities into an array, keeping duplicates and empty items. Blank text yields null."""
    return text.parse_amenities(blank_to_null(F.col(column)))


def format_alternatives(alternatives: DataFrame, *keys: str) -> DataFrame:
    """Project ranked candidates to the output schema that the applications write."""
    return alternatives.select(
        *keys,
        "rank",
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "number_of_common_amenities",
        "distance",
        "price",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
