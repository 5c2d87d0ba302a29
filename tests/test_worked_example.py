"""End-to-end tests of the jobs and CLI on raw input files, checked against hand-computed results."""

import json
from pathlib import Path

import pytest

from lodgelens import cli
from lodgelens.analyses import guests, hosts, labels
from lodgelens.analyses.alternatives.recommender import Recommender
from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.sql import build_analyst_views, run_sql
from lodgelens.jobs import alternatives, keywords, neighbourhoods, reports
from lodgelens.sources.tables import RawTables
from tests.comparison import assert_same_rows

LISTINGS = """\
price|id|name|city|room_type|host_id|host_name|reviews_per_month|latitude|longitude|amenities\
|description
$100.00|1|One|A|Entire|10|Ann|0.7|0|0|{TV,Wifi,Dog(s),Dogs}|Cozy loft, cozy bed.
$90.99|2|"Two ""B"" "|A|Entire|10|Ann|1.4|0|0.01|{TV,Wifi}|Sunny loft
$105.00|3|Three|A|Entire|11|Ben||0.02|0|{TV,Dogs,Dog(s)}|Cozy room
$110.00|4|Four|A|Entire|12||0.35|0|0.03|{}|
$45.00|5|Five|A|Private|12||2.1|0.01|0.01|{TV}|Quiet room
$80.00|6|Six|B|Entire|10|Ann||1|0|{TV,Wifi}|Quiet cabin
$1,251.00|7|Seven|B|Entire|13|Dee||1|0.01|{Pool}|Sunny villa
"""
CALENDAR = "listing_id|date|available\n7|2024-01-15|t\n" + "".join(
    [f"{listing}|2024-01-15|f\n" for listing in range(1, 7)]
    + [f"{listing}|2024-01-16|t\n" for listing in (1, 2, 3, 5, 6, 7)]
)
REVIEWS = """\
listing_id|reviewer_id|reviewer_name
1|100|Flo
2|100|Flo
3|101|Gil
7|101|Gil
6|102|Hal
"""
NEIGHBOURHOODS = (
    "id|neighbourhood\n1|Nor'\n2|Nor'\n3|South\n4|South\n5|South\n6|East\n7|\n"
)

REQUEST = (1, "2024-01-15", 10, 10, 10)


def write_source_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).write_text(content.replace("|", "\t"))
    return str(folder)


def read_single_part_file(out_dir: Path) -> str:
    (part_file,) = out_dir.glob("part-*")
    return part_file.read_text()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    files = {
        "listings_us.csv": LISTINGS,
        "calendar_days.tsv": CALENDAR,
        "reviews": REVIEWS,
        "neighbourhood_map.tsv": NEIGHBOURHOODS,
    }
    return write_source_files(tmp_path_factory.mktemp("delivery"), files)


def test_profile_report(spark, folder):
    counts = {
        row[:2]: row[2] for row in reports.profile_report(spark, folder).collect()
    }
    assert len(counts) == 12 + 2
    assert counts["column", "host_name"] == 3
    assert counts["column", "price"] == 7
    assert counts["city", "A"] == counts["city", "B"] == 2


def test_city_report(spark, folder):
    expected = [
        ("A", "Entire", 101, 90, 1.1375, 78, 5640.0),
        ("A", "Private", 45, 90, 1.1375, 78, 5640.0),
        ("B", "Entire", 666, 666, None, 0, 0.0),
    ]
    assert_same_rows(reports.city_report(spark, folder), expected)


def test_host_report(spark, folder):
    ranking = [
        ("A", 1, 10, "Ann", 190),
        ("A", 2, 11, "Ben", 105),
        ("A", 3, 12, None, 45),
        ("B", 1, 13, "Dee", 2502),
        ("B", 2, 10, "Ann", 80),
    ]
    assert_same_rows(
        reports.host_report(spark, folder), [(*row, 1.75, 0.5) for row in ranking]
    )


def test_guest_report(spark, folder):
    expected = [
        ("top_guests", "A", 1, 100, "Flo", 6),
        ("top_guests", "A", 2, 101, "Gil", 3),
        ("top_guests", "B", 1, 101, "Gil", 3),
        ("top_guests", "B", 2, 102, "Hal", 3),
        ("top_spender", None, 1, 101, "Gil", 4068),
    ]
    assert_same_rows(reports.guest_report(spark, folder), expected)


def test_ranking_labels(spark, folder):
    tables = RawTables(spark, folder)
    labelled = labels.format_ranking_labels(
        hosts.get_top_hosts_by_city(tables.listings, tables.calendar),
        guests.get_top_guests_by_city(tables.reviews, tables.listings),
    )
    expected = [
        ("hosts", "A", "Ann ($190), Ben ($105), null ($45)"),
        ("hosts", "B", "Dee ($2502), Ann ($80)"),
        ("guests", "A", "Flo (6), Gil (3)"),
        ("guests", "B", "Gil (3), Hal (3)"),
    ]
    assert_same_rows(labelled, expected)


@pytest.mark.parametrize(
    ("option", "subject", "lines"),
    [
        ("-l", "1", "bed\t1.5\ncozy\t1.5\nloft\t0.75\n"),
        ("-n", "Nor'", "bed\t1.2\ncozy\t1.2\nloft\t1.2\nsunny\t0.6\n"),
        ("-c", "Nor'", "loft\t1.2\nbed\t0.6\ncozy\t0.6\nsunny\t0.6\n"),
        ("-l", "4", ""),
        ("-l", "99", ""),
        ("-n", "Nowhere", ""),
        ("-c", "Nowhere", ""),
    ],
)
def test_keywords_cli_writes_term_scores(
    spark, folder, tmp_path, option, subject, lines
):
    cli.main(["keywords", folder, option, subject, "-o", str(tmp_path / "out")])
    assert read_single_part_file(tmp_path / "out") == lines


def test_alternatives_cli_writes_single_file_in_rank_order(spark, folder, tmp_path):
    cli.main(["alternatives", folder, *map(str, REQUEST), "-o", str(tmp_path / "out")])
    header, *rows = (
        line.split("\t")
        for line in read_single_part_file(tmp_path / "out").splitlines()
    )
    columns = (
        "listing_id listing_name number_of_common_amenities distance price lat lon"
    )
    assert header == columns.split()
    assert [row[:3] for row in rows] == [
        ["3", "Three", "3"],
        ["2", '"Two ""B"" "', "2"],
    ]
    assert [float(row[3]) for row in rows] == pytest.approx(
        [2.224527, 1.112263], abs=1e-6
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CandidateRules(), [3, 2]),
        (CandidateRules(whole_multiples=True), [2]),
        (CandidateRules(include_anchor=True), [1, 3, 2]),
        (CandidateRules(flag="t"), []),
    ],
)
def test_single_and_batch_requests_apply_same_rules(
    spark, folder, tmp_path, rules, expected
):
    single_df = alternatives.recommend(
        spark, folder, *REQUEST, str(tmp_path / "out"), rules
    )
    assert_same_rows(single_df.select("rank", "listing_id"), enumerate(expected, 1))

    tables = RawTables(spark, folder)
    columns = ["request_id", "listing_id", "date", "price_pct", "max_km", "top_n"]
    requests = spark.createDataFrame([(0, *REQUEST)], columns)
    batch_df = Recommender(tables.listings, tables.calendar, rules).answer(requests)
    assert_same_rows(batch_df.select("rank", "id"), enumerate(expected, 1))


def test_unknown_listing_has_no_alternatives(spark, folder, tmp_path):
    assert alternatives.recommend(
        spark, folder, 99, *REQUEST[1:], str(tmp_path / "out")
    ).isEmpty()
    assert len(read_single_part_file(tmp_path / "out").splitlines()) == 1


@pytest.mark.parametrize(
    "arguments", [["keywords", "-l", "1"], ["alternatives", *map(str, REQUEST)]]
)
def test_existing_output_is_never_overwritten(spark, folder, tmp_path, arguments):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(SystemExit, match="already exists"):
        cli.main([arguments[0], folder, *arguments[1:], "-o", str(tmp_path)])
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]


def test_keywords_job_reads_generated_neighbourhood_mapping(spark, tmp_path):
    ring = [[-1, -0.005], [0.02, -0.005], [0.02, 0.005], [-1, 0.005]]
    geometry = {"type": "Polygon", "coordinates": [ring]}
    feature = {"properties": {"neighbourhood": "N"}, "geometry": geometry}
    document = json.dumps({"features": [feature]})
    (tmp_path / "boundary_files").mkdir()
    files = {
        "boundary_files/a.geojson": document,
        "boundary_files/cut.geojson": document[:-2],
    }
    folder = write_source_files(tmp_path, {"listings.tsv": LISTINGS, **files})

    mapping = neighbourhoods.write_neighbourhood_mapping(
        spark, folder, f"{folder}/neighbourhood_map"
    )
    assert_same_rows(
        mapping, [(1, "N", 1), (2, "N", 1), *((n, None, 0) for n in range(3, 8))]
    )
    ranking = keywords.for_neighbourhood(spark, folder, "N", f"{folder}/keywords")
    assert [row.term for row in ranking.sort("rank").collect()] == [
        "bed",
        "cozy",
        "loft",
        "sunny",
    ]


def test_bound_parameters_prevent_sql_injection(spark, folder):
    views = build_analyst_views(RawTables(spark, folder).listings)
    statement = "SELECT count(*) FROM listings WHERE city = :city"
    assert run_sql(views, statement, {"city": "B"}).first()[0] == 2
    assert run_sql(views, statement, {"city": "B' OR '1' = '1"}).first()[0] == 0


def test_cli_prints_or_saves_results(spark, folder, data_dir, tmp_path, capsys):
    statement = "SELECT sum(nights) * 1000 FROM nights_per_listing WHERE id = :id"
    cli.main(["sql", folder, statement, "-p", "id", "7"])
    assert "2000" in capsys.readouterr().out

    cli.main(["query", data_dir, "top_spender", "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="listings"):
        reports.city_report(spark, str(tmp_path))


def test_sql_cli_supports_typed_parameters_and_tsv_options(spark, tmp_path):
    listings = "id|host_id|price|name|host_name|city\n"
    listings += '1|1|$110|"a \\"b\\" c"\n2|1|$111|x\n3|1|$5|y\n'
    folder = write_source_files(tmp_path, {"listings": listings})
    save_path = str(tmp_path / "out")
    statement = "SELECT name FROM listings WHERE price < :p ORDER BY id LIMIT :n"
    parameters = ["-p", "p:number", "110.5", "-p", "n:int", "1"]
    tsv_options = ["--escape", "\\", "--single-line", "listings"]
    cli.main(["sql", folder, statement, *parameters, *tsv_options, "--save", save_path])
    assert_same_rows(spark.read.parquet(save_path), [('a "b" c',)])
    with pytest.raises(SystemExit, match="n:int"):
        cli.main(["sql", folder, statement, "-p", "n:int", "many"])
