"""Filter crawled URLs against blocklists as of each URL's fetch time.

Blocklists change over time: a site may be listed, cleaned up and delisted, or sold and listed years
after it was crawled. Timestamped entries are therefore converted to validity intervals, and an
as-of join matches each capture to the entries that were active when it was fetched.

A ``pattern`` is a host with an optional path, and also matches subdomains and subpaths. Only whole
host labels and path segments match. Scheme, port and query are ignored, and hosts are
case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.rows import as_build_side, null_to_empty, unwrap_doc
from lodgelens.llm.urls import host_of, path_of
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ordered import OrderedGroups
from lodgelens.runtime.scratch import materialize

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_CAPTURE_KEYS = ["url", "fetched_at"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each ``pattern``'s ``action`` and ``category`` per [``valid_from``, ``valid_to``) interval.

    An entry has ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at``. It is valid
    until it expires or the pattern's next entry supersedes it; ``valid_to`` is null if neither
    happens. Entries without a host, a date or one of the ``ACTIONS`` are dropped, duplicates count
    once, and a pattern's intervals never overlap.
    """
    pattern = F.col("pattern")
    valid_entries = (
        entries.where(host_of(pattern) != "")
        .select(
            F.concat_ws("/", host_of(pattern), _path_segments(pattern)).alias(
                "pattern"
            ),
            "action",
            "category",
            F.col("listed_at").try_cast("timestamp").alias("valid_from"),
            F.col("expires_at").try_cast("timestamp").alias("expires_at"),
        )
        .where(F.col("valid_from").isNotNull() & F.col("action").isin(*ACTIONS))
        .withColumn("strength", F.array_position(F.lit(list(ACTIONS)), F.col("action")))
    )
    order_by = ["valid_from", "strength", F.asc_nulls_last("expires_at"), "category"]
    history = (
        OrderedGroups.sort(valid_entries, ["pattern"], order_by)
        .with_next("next", "valid_from")
        .rows
    )
    valid_to = F.least("expires_at", "next.valid_from").alias("valid_to")
    return (
        history.select("pattern", "action", "category", "valid_from", valid_to)
        .where(F.col("action") != "remove")
        .where(_is_before(F.col("valid_from"), F.col("valid_to")))
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``listing`` for each ``url`` and ``fetched_at``.

    The active entry with the longest host, then the longest path, takes precedence, so an ``allow``
    can exempt part of a blocked site. If nothing matches, or the URL or timestamp is null or
    malformed, ``listing`` is null and the capture is not blocked. All rows and other columns are
    preserved; existing ``blocked`` and ``listing`` columns are replaced. Either input may be empty.

    Captures and intervals are range-partitioned and sorted together, and each capture takes the
    latest preceding interval. A frequently fetched site with a long history is therefore spread
    across many tasks and causes no join explosion.
    """
    intervals = materialize(validity_intervals(entries))
    join_keys = [
        null_to_empty("url"),
        F.col("fetched_at").try_cast("timestamp").alias("fetched_at"),
    ]
    distinct_captures = captures.select(*join_keys).dropna().distinct()

    listing = F.struct(*intervals.columns).alias("listing")
    timeline = (
        _candidate_patterns(distinct_captures, intervals)
        .withColumnRenamed("fetched_at", "at")
        .unionByName(
            intervals.select("pattern", F.col("valid_from").alias("at"), listing),
            allowMissingColumns=True,
        )
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    sorted_timeline = OrderedGroups.sort(
        timeline, ["pattern"], ["at", F.asc_nulls_first("url")]
    )
    host = F.substring_index("pattern", "/", 1)
    best_matches = materialize(
        sorted_timeline.with_latest("latest", F.col("listing"))
        .rows.where(F.col("url").isNotNull() & F.col("latest").isNotNull())
        .where(_is_before(F.col("at"), F.col("latest.valid_to")))
        .groupBy("url", F.col("at").alias("fetched_at"))
        .agg(
            F.max_by("latest", F.struct(F.length(host), F.length("pattern"))).alias(
                "listing"
            )
        )
    )
    wrapped = captures.select(F.struct("*").alias("doc"), *join_keys)
    return unwrap_doc(
        wrapped.join(as_build_side(best_matches), _CAPTURE_KEYS, "left"),
        blocked=F.col("listing.action").eqNullSafe("block"),
        listing=F.col("listing"),
    )


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and matching ``pattern``, regardless of when it was listed."""
    patterns = materialize(intervals.select("pattern").distinct())
    # Candidates never need more host labels or path segments than the longest pattern has.
    max_labels, max_segments = patterns.agg(
        F.max(F.size(F.split(host_of(F.col("pattern")), r"\."))),
        F.max(F.size(_path_segments(F.col("pattern")))),
    ).first()

    def explode_lengths(min_len: int, max_len: int | None, parts: Column) -> Column:
        return F.explode(
            F.sequence(
                F.lit(min_len), F.least(F.size(parts), F.lit(max_len or min_len))
            )
        )

    host = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("n_labels")
    )
    candidates = materialize(
        captures.withColumns(
            {"host": host_of(F.col("url")), "segments": _path_segments(F.col("url"))}
        )
        .withColumn("n_labels", explode_lengths(1, max_labels, F.split("host", r"\.")))
        .withColumn("n_segments", explode_lengths(0, max_segments, F.col("segments")))
        .select(
            *_CAPTURE_KEYS,
            F.concat_ws("/", host, F.slice("segments", 1, F.col("n_segments"))).alias(
                "pattern"
            ),
        )
    )
    return lookup_join(candidates, patterns, ["pattern"])


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(path_of(url), "/"), "")


def _is_before(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)
