"""Tests for load and merge jobs: output, idempotency and recovery from interruption."""

from datetime import UTC, date, datetime

import pytest

from lodgelens import cli
from lodgelens.jobs import loading
from lodgelens.jobs.listing_store import ListingStore, StoredVocabulary
from lodgelens.sources.documents import write_files
from lodgelens.sources.tables import ParquetTables
from tests import brute_force
from tests.comparison import assert_same_rows, fetch_rows, create_df
from tests.measuring import rows_moved
from tests.stopping import Stopped, stopped_at_publication

UPDATE_SCHEMA = (
    "update_id long, id long, scraped_at timestamp, removed boolean, description string"
)


def updates(spark, *rows):
    """Build updates from (update ID, listing ID, day of month, description); a None description is a delete."""
    records = [
        (
            update_id,
            listing_id,
            datetime(2017, 1, day, tzinfo=UTC),
            description is None,
            description,
        )
        for update_id, listing_id, day, description in rows
    ]
    return create_df(spark, records, UPDATE_SCHEMA)


@pytest.fixture
def store(spark, tmp_path) -> ListingStore:
    listing_store = ListingStore(spark, str(tmp_path / "listings"), ["description"])
    initial_rows = [(1, "old loft"), (2, "old barn"), (3, "same")]
    listing_store.initialise(
        create_df(spark, initial_rows, "id long, description string")
    )
    return listing_store


@pytest.mark.parametrize("publication", [1, 2])
def test_interrupted_calendar_load_can_be_rerun(spark, tmp_path, publication):
    lines = [
        "listing_id\tdate\tavailable",
        *["1\t2017-01-01\tt"] * 2,
        "2\t2017-01-02\tf",
    ]
    lines += ["3\t2017-02-30\tt", "3\t2017-01-01\tT", "4\t2017-01-01\t"]
    (tmp_path / "calendar_days.tsv").write_text("\n".join(lines))
    output_dir = tmp_path / "out"

    with stopped_at_publication(publication), pytest.raises(Stopped):
        loading.load_calendar(spark, str(tmp_path), str(output_dir))
    expected = [
        (date(2017, 1, 1), 2, 1, 2),
        (date(2017, 1, 2), 1, 1, 0),
        (None, 3, 2, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            loading.load_calendar(spark, str(tmp_path), str(output_dir)), expected
        )

    partitions = {path.name for path in output_dir.glob("days/batch=0/date=*")}
    assert partitions == {"date=2017-01-01", "date=2017-01-02"}
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")).select(
            "date_text", "reason"
        ),
        [("2017-02-30", "unreadable date"), *[("2017-01-01", "unknown flag")] * 2],
    )


def test_review_load_matches_reference_csv_parser(spark, either_dir, tmp_path):
    files = ParquetTables(spark, either_dir).scraped("review_files")
    valid_rows, n_invalid = brute_force.parse_review_records(
        row.content for row in files.collect()
    )
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_files(files, input_dir)

    for _ in range(2):
        assert_same_rows(
            loading.load_review_files(spark, input_dir, output_dir), valid_rows
        )
    assert (
        loading.ReviewStore(spark, output_dir).quarantine.read().dropna().count()
        == n_invalid
        > 0
    )


def test_merge_ignores_stale_and_duplicate_updates(spark, store):
    latest_updates = updates(
        spark, (10, 1, 5, "new"), (11, 2, 5, None), (12, 4, 5, "a"), (13, 4, 5, "b")
    )
    store.merge(latest_updates)
    store.merge(updates(spark, (20, 1, 4, "stale"), (21, 2, 4, "revived")))
    store.merge(latest_updates)

    assert_same_rows(
        store.current().drop("scraped_at"), [(1, "new"), (3, "same"), (4, "b")]
    )
    assert store.changes(2, "description").isEmpty()
    assert store.changes(3, "description").isEmpty()


def test_interrupted_merge_leaves_table_readable(spark, store):
    original_rows = store.current().collect()
    deletes = updates(spark, (10, 1, 5, None))
    with stopped_at_publication(1), pytest.raises(Stopped):
        store.merge(deletes)
    assert_same_rows(store.current(), original_rows)

    store.merge(deletes)
    assert_same_rows(store.current().select("id"), [(2,), (3,)])


def test_cli_merges_updates(spark, awkward_dir, tmp_path):
    updates_path = f"{awkward_dir}/listing_updates.parquet"
    result_path = f"{tmp_path}/saved"
    cli.main(
        [
            "merge-updates",
            awkward_dir,
            updates_path,
            "-o",
            f"{tmp_path}/store",
            "--save",
            result_path,
        ]
    )
    expected = fetch_rows(
        awkward_dir, "SELECT id, price, lat, description FROM current_homes"
    )
    actual = spark.read.parquet(result_path).select(
        "id", "price", "latitude", "description"
    )
    assert_same_rows(actual, expected)


def test_merge_requires_initialised_store(spark, tmp_path):
    with pytest.raises(ValueError, match="initialise"):
        ListingStore(spark, str(tmp_path), ["description"]).merge(updates(spark))


def test_vocabulary_recounts_only_changed_descriptions(spark, store, tmp_path):
    vocabulary = StoredVocabulary(spark, str(tmp_path / "vocabulary"), store)
    updates_df = updates(
        spark, (10, 1, 5, "new loft"), (11, 2, 5, None), (12, 3, 5, "same")
    )
    expected = [
        ("old", 2, 0, None),
        ("barn", 1, 0, None),
        ("loft", 1, 1, 2.0),
        ("same", 1, 1, 2.0),
        ("new", 0, 1, 2.0),
    ]
    for _ in range(2):
        store.merge(updates_df)
        vocabulary.catch_up()
        assert_same_rows(vocabulary.since(0), expected)
    assert {row.id for row in store.changes(1, "description").collect()} == {1, 2}


def test_merging_one_update_shuffles_only_that_listing(spark, tmp_path):
    listing_store = ListingStore(spark, str(tmp_path), ["description"])
    listing_store.initialise(
        spark.range(20_000).selectExpr("id", "'old' AS description")
    )
    with rows_moved(spark) as metrics:
        listing_store.merge(updates(spark, (1, 7, 1, "new")))
        assert_same_rows(
            listing_store.changes(1, "description"), [(7, "old", -1), (7, "new", 1)]
        )
    assert metrics["shuffled"] < 10
