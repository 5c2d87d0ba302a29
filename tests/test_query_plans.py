"""Check query plans for scalability: column pruning, pushdown, join strategies and shuffles."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.analyses.alternatives.recommender import Recommender
from lodgelens.analyses.keywords import (
    extract_listing_keywords,
    extract_neighbourhood_keywords,
)
from lodgelens.plans import alternatives, analyst, guests, hosts, keywords, occupancy
from lodgelens.plans.definitions import defined_queries
from lodgelens.sources.tables import ParquetTables
from tests.measuring import rows_moved


def plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(df))
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_top_hosts_prunes_columns_and_limits_before_shuffle(spark, data_dir):
    query = hosts.top_hosts_by_city(spark, data_dir)
    required_columns = {
        "id",
        "city",
        "host_id",
        "host_name",
        "price",
        "listing_id",
        "available",
    }
    assert get_scanned_columns(query) == required_columns
    assert "EqualTo(available,t)" in plan(query)
    assert "row_number(), 3, Partial" in plan(query)


def test_date_and_listing_id_filters_are_pushed_down(spark, data_dir):
    text = plan(alternatives.alternative_listings(spark, data_dir))
    assert "EqualTo(date,2016-12-29)" in text and "EqualTo(id," in text
    assert "TakeOrderedAndProject" in text


def test_saved_search_pushes_down_date_range_and_limits_before_shuffle(spark, data_dir):
    text = plan(analyst.flexible_stay_search(spark, data_dir))
    assert (
        "GreaterThanOrEqual(date,2016-12-19)" in text
        and "row_number(), 10, Partial" in text
    )


def test_term_counts_are_not_shuffled(spark, data_dir):
    assert "hashpartitioning" not in plan(keywords.term_frequency(spark, data_dir))


def test_top_terms_shuffles_once_before_exploding_terms(spark, data_dir):
    tree = plan(keywords.top_terms(spark, data_dir)).split("\n\n")[0]
    assert tree.count("- Exchange") == 1
    assert tree.index("Generate") < tree.index("- Exchange")


def test_texts_and_dates_are_parsed_once(spark, data_dir):
    assert plan(keywords.term_frequency(spark, data_dir)).count("regexp_replace") == 1
    assert plan(occupancy.daily_occupancy(spark, data_dir)).count("RLIKE(date") == 1


def test_listings_are_broadcast_only_below_threshold(spark, spark_at_scale, data_dir):
    assert "SortMergeJoin" not in plan(guests.guest_nights(spark, data_dir))
    assert "SortMergeJoin" in plan(guests.guest_nights(spark_at_scale, data_dir))


def test_keyword_extraction_limits_data_movement_to_target_listings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    ids = session.range(2_500_000).where("id < 30000")
    listings = ids.selectExpr("id", "concat('common own', id) AS description")
    mapping = ids.selectExpr("id", "string(id div 3) AS neighbourhood")
    with rows_moved(spark) as metrics:
        listing_scores = (
            extract_listing_keywords(listings, 7).select("term", "score").collect()
        )
        neighbourhood_scores = (
            extract_neighbourhood_keywords(listings, mapping, "0")
            .select("term", "score")
            .collect()
        )
    assert dict(listing_scores) == {"own7": 15_000, "common": 0.5}
    assert dict(neighbourhood_scores) == {
        "own0": 7500,
        "own1": 7500,
        "own2": 7500,
        "common": 0.75,
    }
    assert metrics.total() < 200


def test_large_top_n_does_not_increase_shuffle_for_other_requests(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = ParquetTables(session, data_dir)
    recommender = Recommender(tables.listings, tables.calendar)
    first_request_id = tables.requests.agg(F.min("request_id")).first()[0]

    def count_shuffled_rows(top_n: int) -> int:
        top_n_col = F.when(F.col("request_id") == first_request_id, top_n).otherwise(1)
        overrides = {
            "top_n": top_n_col,
            "max_km": F.lit(20_000),
            "price_pct": F.lit(900),
        }
        with rows_moved(spark) as metrics:
            recommender.answer(tables.requests.withColumns(overrides)).count()
        return metrics["shuffled"]

    assert count_shuffled_rows(5000) < 1.6 * count_shuffled_rows(1)
