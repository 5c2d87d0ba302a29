"""Tests for file formats, stored tables and scratch storage."""

import json
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lodgelens.analyses.calendar import nights_per_listing
from lodgelens.plans.staging import stage_input_files
from lodgelens.runtime import scratch
from lodgelens.sources import documents, geojson, tsv
from lodgelens.sources.stored import StoredTable, sum_by
from lodgelens.sources.tables import ParquetTables
from lodgelens.streaming.job import get_default_settings
from tests.comparison import assert_same_rows, create_df
from tests.measuring import rows_moved


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(params=["file by file", "split by split"])
def read_tsv(request, spark):
    whole_file = request.param == "file by file"
    return partial(
        tsv.read_tsv, spark if whole_file else session_with_split_size(spark, 150)
    )


def test_tsv_round_trip_preserves_special_characters(spark, read_tsv, tmp_path):
    # Generate values from characters that commonly break TSV readers and writers.
    alphabet = [
        '"',
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "a",
        "#",
        "\0",
        "\U0001f33f",
        "\ufeff",
    ]
    rng = Random(1)

    def random_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 5)))

    rows = [(random_text(), str(i), random_text()) for i in range(3000)]
    path = str(tmp_path / "out")
    tsv.write_tsv(
        create_df(spark, rows, "a string, id string, b string"), path, rows_per_file=300
    )
    assert_same_rows(read_tsv(path), [(a or None, n, b or None) for a, n, b in rows])


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_crlf_line_endings(read_tsv, tmp_path, multi_line):
    (tmp_path / "a.tsv").write_bytes(b'id\tname\r\n1\t"a\tb"\r\n2\t\r\n')
    df = read_tsv(str(tmp_path), multi_line)
    assert df.columns == ["id", "name"]
    assert_same_rows(df, [("1", "a\tb"), ("2", None)])


def test_rejects_files_with_mismatched_headers(read_tsv, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tname\n1\tAda\n")
    (tmp_path / "b.tsv").write_text("name\tid\nBo\t2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_tsv(str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [1, 11, 2**27])
@pytest.mark.parametrize("escape", ['"', "\\"])
def test_malformed_tsv_parsing_is_independent_of_split_size(
    spark, tmp_path, escape, split_bytes
):
    # Synthetic records with deliberately irregular quoting and field counts.
    records = {
        '1\t5" screen\tx': ("1", '5" screen', "x"),
        '2\t"a\r\nb"\t"\n\n"': ("2", "a\r\nb", "\n\n"),
        "3": ("3", None, None),
        '4\t7" screen\t\ttoo\t"lo\nng"': ("4", '7" screen', None),
        f'"5"\t"{escape}"\n\t{escape}"é\n"\t': ("5", '"\n\t"é\n', None),
        '6\t"' + "many\n" * 20 + '"': ("6", "many\n" * 20, None),
        '7\t"never\nclosed': ("7", "never\nclosed", None),
    }
    (tmp_path / "a.tsv").write_bytes(
        "\r\n".join(["\ufeffid\tname\tnote", "", *records]).encode()
    )
    df = tsv.read_tsv(
        session_with_split_size(spark, split_bytes), str(tmp_path), escape=escape
    )
    assert df.columns == ["id", "name", "note"]
    assert_same_rows(df, records.values())


def test_only_records_crossing_split_boundaries_are_shuffled(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tname\n" + '1\t"a\nb\nc"\n' * 20_000)
    with rows_moved(spark) as metrics:
        rows = tsv.read_tsv(
            session_with_split_size(spark, 19_997), str(tmp_path)
        ).collect()
    assert rows == [("1", "a\nb\nc")] * 20_000
    assert 0 < metrics["shuffled"] < 40


def test_staging_preserves_columns_and_calendar_is_scanned_once(spark, data_dir):
    tables = ParquetTables(spark, data_dir)
    staged = stage_input_files(tables, "listings", "reviews", "calendar_days")
    for name in ("listings", "reviews", "calendar_days"):
        assert staged.text(name).columns == tables.scraped(name).columns
    plan = (
        nights_per_listing(staged.calendar)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_calendar_with_embedded_newlines_is_staged_as_multiline(spark, tmp_path):
    rows = [(1, "2017\n01", "t")]
    schema = "listing_id long, date string, available string"
    create_df(spark, rows, schema).write.parquet(
        str(tmp_path / "calendar_days.parquet")
    )
    assert_same_rows(
        stage_input_files(
            ParquetTables(spark, str(tmp_path)), "calendar_days"
        ).calendar,
        rows,
    )


def test_single_geojson_file_is_distributed_across_partitions(spark, tmp_path):
    feature = {
        "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1]]]}
    }
    (tmp_path / "A.geojson").write_text(json.dumps({"features": [feature] * 4000}))
    polygons = geojson.polygons(geojson.read_documents(spark, str(tmp_path)))
    sizes = [
        row[1] for row in polygons.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_write_files_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "../escape",
        "_hidden",
        ".hidden",
        "a/b",
        "c:d*",
        "packed.gz",
        "é" * 300,
        "",
    ]
    rows = [(name, f"{i}\r\nno line end é") for i, name in enumerate(names)]
    out_dir = tmp_path / "out"
    documents.write_files(
        create_df(spark, rows, "file_name string, content string"), str(out_dir)
    )

    assert list(tmp_path.iterdir()) == [out_dir]
    actual = documents.read_files(spark, str(out_dir)).select("content")
    assert_same_rows(actual, [row[1:] for row in rows])


def test_malformed_features_are_skipped_without_shifting_indices(spark):
    ring = [[0, 0, 9], [1, 0], [0, 1]]
    malformed = [[], [[]], [ring[:2]], [[*ring, [5]]], [[*ring, [5, None]]]]
    malformed += [[[ring]], ring, "x", None]
    features = [None, 7, {"geometry": []}]
    features += [
        {"geometry": {"type": "Polygon", "coordinates": coords}} for coords in malformed
    ]
    features += [
        {"properties": None, "geometry": {"type": "Polygon", "coordinates": [ring]}}
    ]
    files = create_df(
        spark,
        [("A", json.dumps({"features": features}))],
        "city string, geojson string",
    )

    rings = [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]]
    expected = ("A", len(features) - 1, 0, None, rings, 0.0, 1.0, 0.0, 1.0)
    assert_same_rows(geojson.polygons(files), [expected])


def test_invalid_json_documents_yield_no_features(spark):
    # Deliberately corrupted copies of a synthetic document.
    valid = '{"features": [{"properties": {"neighbourhood": "A"}}], "type": "FeatureCollection"}'
    corrupt = [
        valid[:-1],
        valid[:-9],
        valid + "}",
        valid + valid,
        f"{valid},{valid}",
        "",
    ]
    corrupt += [valid.replace('"', "'"), valid.replace('"A"', "NaN")]
    rows = [("whole", f" {valid}\n"), *(("broken", text) for text in corrupt)]
    actual = geojson.features(create_df(spark, rows, "city string, geojson string"))
    assert_same_rows(actual.select("city", "neighbourhood"), [("whole", "A")])


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.commit(0, spark.range(2))
    table.commit(0, spark.range(50))

    failing = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.commit(1, spark.range(100).select(failing))
    assert table.batches() == [0]

    table.commit(1, spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0), (5, 1)])


def test_snapshots_reduce_files_read_and_preserve_totals(spark, tmp_path):
    schema = "key string, n long"
    table = StoredTable(spark, str(tmp_path), schema, sum_by("key"), snapshot_every=2)
    for batch_id in range(5):
        table.commit(batch_id, create_df(spark, [(None, 1), ("a", batch_id)], schema))

    for as_of in range(5):
        assert_same_rows(
            table.read(as_of), [(None, as_of + 1), ("a", sum(range(as_of + 1)))]
        )
    input_dirs = {Path(urlparse(uri).path).parent for uri in table.read().inputFiles()}
    assert input_dirs == {tmp_path / "_snapshots" / "batch=3", tmp_path / "batch=4"}


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    shared_dir = Path(urlparse(scratch.shared_folder(spark)).path)
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(shared_dir)
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    released_df = scratch.materialize(source_df)
    retained_df = scratch.materialize(source_df)
    scratch_file = Path(urlparse(released_df.inputFiles()[0]).path)
    scratch.release(released_df, source_df, retained_df.select("id"))
    assert not scratch_file.exists()
    assert source_df.count() == retained_df.count() == 3


def test_state_partition_count_on_cluster_ignores_initial_parallelism():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert "spark.sql.shuffle.partitions" not in get_default_settings(context)
