"""Parse neighbourhood boundaries from GeoJSON feature collections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.runtime.sizing import input_bytes, shuffle_partitions
from lodgelens.sources.documents import read_files

_BYTES_PER_TASK = 2**15

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_GEOJSON_SCHEMA = "documents array<struct<features: array<string>>>, complete boolean"
# The nesting depth of ``coordinates`` depends on the geometry type, so parsing them is deferred.
_FEATURE_SCHEMA = "properties struct<neighbourhood: string>, geometry struct<type: string, coordinates: string>"
_MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``geojson`` document per file under ``path``, with ``city`` from the file name."""
    stem = F.regexp_replace("file_name", r"\.(geo)?json\z", "")
    return read_files(spark, path).select(
        F.coalesce(F.try_url_decode(stem), stem).alias("city"),
        F.col("content").alias("geojson"),
    )


def features(documents: DataFrame) -> DataFrame:
    """Return one row per feature: city, feature_no, neighbourhood, geometry_type, raw coordinates.

    Documents that are not entirely valid JSON produce no rows. Each feature is parsed separately,
    so a malformed feature does not affect the others and the features of a large document are
    distributed across tasks.
    """
    # ``from_json`` stops after the first value and returns partial results on error. A sentinel
    # appended after the document is parsed only if the document is one complete JSON value.
    wrapped = F.concat(F.lit('{"documents":['), "geojson", F.lit('],"complete":true}'))
    is_valid_json = F.col("envelope.complete") & (
        F.array_size("envelope.documents") == 1
    )
    raw_features = F.when(is_valid_json, F.col("envelope.documents")[0]["features"])
    feature = F.from_json("text", _FEATURE_SCHEMA, _STRICT_JSON)
    n_tasks = min(
        shuffle_partitions(documents), input_bytes(documents) // _BYTES_PER_TASK + 1
    )
    return (
        documents.select(
            "city",
            F.from_json(wrapped, _GEOJSON_SCHEMA, _STRICT_JSON).alias("envelope"),
        )
        .select("city", F.posexplode(raw_features).alias("feature_no", "text"))
        .repartition(n_tasks, "city", "feature_no")
        # Expand the struct with a generator so that filters do not re-parse each feature.
        .select("city", "feature_no", F.inline(F.array(feature)))
        .select(
            "city",
            "feature_no",
            "properties.neighbourhood",
            F.col("geometry.type").alias("geometry_type"),
            "geometry.coordinates",
        )
    )


def polygons(documents: DataFrame) -> DataFrame:
    """Return one row per polygon of every well-formed Polygon and MultiPolygon feature.

    The columns are city, feature_no, polygon_no, neighbourhood, rings, min_lat, max_lat, min_lon
    and max_lon. Rings are unchanged, except that vertices keep only their first two coordinates.
    """
    geometry_type = F.col("geometry_type")
    as_multipolygon = F.when(
        geometry_type == "MultiPolygon", F.col("coordinates")
    ).when(geometry_type == "Polygon", F.concat(F.lit("["), "coordinates", F.lit("]")))
    valid_polygons = F.when(F.forall("shapes", _is_polygon), F.col("shapes"))
    rings_2d = F.transform(
        "rings", lambda ring: F.transform(ring, lambda v: F.slice(v, 1, 2))
    )
    return (
        features(documents)
        .withColumn(
            "shapes", F.from_json(as_multipolygon, _MULTIPOLYGON_SCHEMA, _STRICT_JSON)
        )
        .select("*", F.posexplode(valid_polygons).alias("polygon_no", "rings"))
        .withColumns({"lons": _extract_coordinates(0), "lats": _extract_coordinates(1)})
        .select(
            "city",
            "feature_no",
            "polygon_no",
            "neighbourhood",
            rings_2d.alias("rings"),
            F.array_min("lats").alias("min_lat"),
            F.array_max("lats").alias("max_lat"),
            F.array_min("lons").alias("min_lon"),
            F.array_max("lons").alias("max_lon"),
        )
    )


def _extract_coordinates(axis: int) -> Column:
    return F.transform(F.flatten("rings"), lambda vertex: vertex[axis])


def _is_polygon(rings: Column) -> Column:
    """Check for at least one ring, each with three or more vertices that start with two numbers."""

    def is_ring(ring: Column) -> Column:
        is_numeric = F.forall(ring, lambda v: (F.get(v, 0) + F.get(v, 1)).isNotNull())
        return (F.array_size(ring) >= 3) & is_numeric

    return (F.array_size(rings) >= 1) & F.forall(rings, is_ring)
