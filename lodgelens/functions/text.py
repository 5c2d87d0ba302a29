"""Text tokenization and amenity list parsing.

Strings are normalized before splitting, so the regex runs once per string instead of once per
token.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalization keeps only ASCII letters, digits, hyphens and the delimiters (comma and space).
DISALLOWED_CHAR_PATTERN = r"[^\p{Alnum}, -]"


def tokenize(text: Column) -> Column:
    """Split text on commas and spaces into lowercase tokens.

    Order and duplicates are preserved. Empty tokens are kept because they count towards the
    distinct token count, except those from trailing delimiters. Line breaks are removed rather
    than treated as delimiters.
    """
    space_delimited = F.rtrim(F.replace(text, F.lit(","), F.lit(" ")))
    return F.when(text.rlike(r"^[, ]++\z"), F.array()).otherwise(
        F.split(_clean_text(space_delimited), " ")
    )


def distinct_terms(tokens: Column) -> Column:
    """Return the distinct non-empty tokens in order of first occurrence."""
    return F.array_remove(F.array_distinct(tokens), "")


def parse_amenities(text: Column) -> Column:
    """Lower-case items of a list such as ``{TV,"Cable TV"}``, with repeats and empty items."""
    items = F.split(F.trim(_clean_text(F.rtrim(text, F.lit(",")))), " *+, *+")
    return F.when(text.rlike(r"^,++\z"), F.array()).otherwise(items)


def amenity_set(text: Column) -> Column:
    """Return the distinct non-empty amenities in an amenity list."""
    return distinct_terms(parse_amenities(text))


def number_duplicates(items: Column) -> Column:
    """Sort normalized items and number the duplicates: ``[b, a, a]`` becomes ``[a, a#2, b]``.

    The set intersection of two results has the same size as the multiset intersection of the inputs.
    """

    def number_occurrences(sorted_items: Column) -> Column:
        def add_suffix(item: Column, index: Column) -> Column:
            occurrence = index + 2 - F.array_position(sorted_items, item)
            return F.concat_ws("#", item, F.when(occurrence > 1, occurrence))

        return F.transform(sorted_items, add_suffix)

    # Wrap in a single-element array so Spark sorts once instead of once per item.
    return F.transform(F.array(F.sort_array(items)), number_occurrences)[0]


def common_amenities(first: Column, second: Column) -> Column:
    """Return the size of the multiset intersection of two arrays, or null if either is null."""
    return F.array_size(
        F.array_intersect(number_duplicates(first), number_duplicates(second))
    )


def _clean_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, DISALLOWED_CHAR_PATTERN, ""))
