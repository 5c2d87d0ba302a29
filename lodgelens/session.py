"""A Spark session with the recommended settings for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text is reduced to ASCII before it is lower-cased, so the ICU tables are never needed.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so a larger cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column dominates the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lodgelens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
