"""Check that streaming jobs update after each micro-batch and recover from mid-batch failures."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lodgelens import cli
from lodgelens.plans.definitions import sql_definition
from lodgelens.plans.streams import stream_review_files
from lodgelens.sources.documents import write_files
from lodgelens.sources.tables import ParquetTables
from lodgelens.streaming.catalog import STREAMING_JOBS
from lodgelens.streaming.reviews import GuestLeaderboard, MonthlyBookings
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows, create_df
from tests.stopping import stopped_at_publication

REVIEW_SCHEMA = "id long, listing_id long, reviewer_id long, date string"


def stop_and_resume(job_name, tables, work_dir, rows, write_fn, publication):
    """Fail the job during its first batch, write the remaining rows, and run a new job instance."""
    input_dir = f"{work_dir}/inbox"
    first_df, second_df = rows.randomSplit([0.5, 0.5], seed=1)

    write_fn(first_df, f"{input_dir}/first")
    job = STREAMING_JOBS[job_name](tables, str(work_dir))
    expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
    with stopped_at_publication(publication), expect_failure:
        job.catch_up(job.watch(input_dir))

    write_fn(second_df, f"{input_dir}/second")
    job = STREAMING_JOBS[job_name](tables, str(work_dir))
    job.catch_up(job.watch(input_dir))
    return job


def write_parquet(rows, path):
    rows.write.parquet(path)


@pytest.mark.parametrize(
    ("name", "streamed", "publication"),
    [
        ("guest_leaderboard", "reviews", 2),
        ("monthly_bookings", "reviews", 1),
        ("host_income", "calendar_days", 1),
        ("city_market", "listing_updates", 2),
        ("neighbourhood_assignment", "listing_updates", 1),
        ("alternatives", "alternative_requests", 1),
        ("request_demand", "alternative_requests", 1),
    ],
)
def test_restart_preserves_exactly_once_semantics(
    spark, awkward_dir, tmp_path, name, streamed, publication
):
    tables = ParquetTables(spark, awkward_dir)
    source_df = tables.scraped(streamed)
    job = stop_and_resume(name, tables, tmp_path, source_df, write_parquet, publication)
    assert_matches_sql(job.result(), awkward_dir, sql_definition(f"stream_{name}"))


def test_stream_cli_rerun_is_idempotent(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    out_dir = str(tmp_path / "out")
    write_parquet(ParquetTables(spark, awkward_dir).calendar, input_dir)
    for save_path in (f"{tmp_path}/first", f"{tmp_path}/second"):
        cli.main(
            [
                "stream",
                awkward_dir,
                "host_income",
                input_dir,
                "-o",
                out_dir,
                "--save",
                save_path,
            ]
        )
        result = spark.read.parquet(save_path)
        assert_matches_sql(result, awkward_dir, sql_definition("stream_host_income"))


def test_file_loader_recovers_between_quarantine_and_table_commits(
    spark, awkward_dir, tmp_path
):
    tables = ParquetTables(spark, awkward_dir)
    files = tables.scraped("review_files")
    job = stop_and_resume(
        "review_files", tables, tmp_path, files, write_files, publication=2
    )
    valid, n_invalid = brute_force.parse_review_records(
        row.content for row in files.collect()
    )
    assert_same_rows(job.store.reviews.read(), valid)
    assert job.store.quarantine.read().count() == n_invalid


def test_stream_review_files_aggregates_by_day(spark, data_dir):
    files = ParquetTables(spark, data_dir).scraped("review_files").collect()
    reviews_by_day = defaultdict(list)
    for _, listing, day, _, _, comments in brute_force.parse_review_records(
        f.content for f in files
    )[0]:
        reviews_by_day[day].append((listing, comments))
    expected = [
        (
            day,
            len(reviews),
            len(dict(reviews)),
            sum(comments is not None for _, comments in reviews),
        )
        for day, reviews in reviews_by_day.items()
    ]
    assert_same_rows(stream_review_files(spark, data_dir), expected)


def test_leaderboard_updates_after_each_micro_batch(spark, tmp_path):
    listings = create_df(spark, [(1, None)], "id long, city string")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = GuestLeaderboard(spark, str(tmp_path), listings, k=1)
    # Guest 8 drops out of the top k and must re-enter with the earlier booking still counted.
    steps = [
        ([(1, 8)], (8, 3)),
        ([(1, 8), (2, 9), (3, 9)], (9, 6)),
        ([(4, 8), (3, 9)], (8, 6)),
    ]
    query = job.start(job.watch(str(input_dir)))
    try:
        for batch, expected_leader in steps:
            reviews = [(review_id, 1, guest_id, None) for review_id, guest_id in batch]
            create_df(spark, reviews, REVIEW_SCHEMA).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert_same_rows(job.result(), [(None, 1, *expected_leader)])
    finally:
        query.stop()
    assert any(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    ), "state is not in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_replay_is_idempotent(spark, tmp_path):
    listings = create_df(spark, [(1, "A", 10)], "id long, city string, price long")
    job = MonthlyBookings(spark, str(tmp_path), listings)
    for _ in range(2):
        job.absorb(create_df(spark, [(1, 1, 8, "2016-05-17")], REVIEW_SCHEMA), 0)
    assert_same_rows(job.result(), [("A", date(2016, 5, 1), 1, 30)])
