"""Command-line interface: ``python -m lodgelens <command> --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from lodgelens.analyses.alternatives.rules import CandidateRules
from lodgelens.analyses.calendar import OPEN
from lodgelens.analyses.sql import SAVED_SEARCHES, build_analyst_views, run_sql
from lodgelens.jobs import (
    alternatives,
    conversion,
    keywords,
    loading,
    neighbourhoods,
    reports,
)
from lodgelens.jobs.listing_store import ListingStore, StoredVocabulary
from lodgelens.plans.catalog import all_queries
from lodgelens.session import build_session
from lodgelens.sources.tables import RawTables, Dialect, ParquetTables, typed_listings
from lodgelens.streaming.catalog import STREAMING_JOBS

Command = Callable[[SparkSession, Namespace], DataFrame]

REPORTS = {
    "profile": reports.profile_report,
    "cities": reports.city_report,
    "hosts": reports.host_report,
    "guests": reports.guest_report,
}

# SQL parameter parsers, keyed by the TYPE in a NAME:TYPE declaration.
PARAMETER_TYPES = {
    "text": str,
    "int": int,
    "number": Decimal,
    "date": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the resulting DataFrame."""
    args = build_parser().parse_args(argv)
    if args.default_output and not args.output:
        args.output = f"{args.input}/{args.default_output}"
    try:
        result = args.run(build_session(f"lodgelens {args.command}"), args)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"lodgelens: {error}") from error
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lodgelens", description="Short-term rental analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        default_output: str | None = None,
        dialect_options: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, default_output=default_output)
        subparser.add_argument(
            "input", help="the folder that holds the input tables or files"
        )
        if default_output:
            subparser.add_argument(
                "-o",
                "--output",
                help=f"where to write (default: input/{default_output})",
            )
        subparser.add_argument(
            "--show", type=int, default=100, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="save all rows as Parquet instead"
        )
        if dialect_options:
            subparser.add_argument(
                "--escape", default=Dialect.escape, help="what marks an inner quote"
            )
            subparser.add_argument(
                "--single-line",
                nargs="*",
                default=Dialect.single_line,
                metavar="TABLE",
                help="the tables without line breaks in their values (default: calendar_days)",
            )
        return subparser

    add_command("report", _report).add_argument("name", choices=REPORTS)

    target_group = add_command(
        "keywords", _run_keywords, "keywords"
    ).add_mutually_exclusive_group(required=True)
    target_group.add_argument("-l", "--listing", type=int, help="a listing id")
    target_group.add_argument(
        "-n", "--neighbourhood", help="a name, set against all listings"
    )
    target_group.add_argument(
        "-c", "--among-neighbourhoods", help="a name, set against the others"
    )

    alternatives_parser = add_command("alternatives", _run_alternatives, "alternatives")
    alternatives_parser.add_argument("listing_id", type=int)
    alternatives_parser.add_argument("date", help="the night wanted, as yyyy-MM-dd")
    alternatives_parser.add_argument(
        "percent", type=int, help="how much dearer an alternative may be"
    )
    alternatives_parser.add_argument("km", type=float, help="how far away it may be")
    alternatives_parser.add_argument("count", type=int, help="how many to return")
    alternatives_parser.add_argument(
        "--flag", default=OPEN, help="the calendar value of an open night"
    )
    alternatives_parser.add_argument(
        "--whole-multiples", action="store_true", help="count full 100%% only"
    )
    alternatives_parser.add_argument(
        "--include-anchor", action="store_true", help="allow the listing itself"
    )

    add_command("neighbourhoods", _run_neighbourhoods, "neighbourhood_map")
    add_command("convert", _run_convert, "converted")
    add_command("load-listings", _run_load_listings, "typed_listings")
    add_command("load-calendar", _run_load_calendar, "typed_calendar").add_argument(
        "--delivery", type=int, default=0, help="a new number for each new delivery"
    )
    add_command(
        "load-reviews", _run_load_reviews, "typed_reviews", dialect_options=False
    )

    merge_parser = add_command(
        "merge-updates", _run_merge_updates, "store", dialect_options=False
    )
    merge_parser.add_argument("updates", help="a Parquet table of later scrapes")

    stream_parser = add_command("stream", _run_stream, "streams", dialect_options=False)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which new files land")
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument(
        "statement", help=f"SQL text, or a saved search: {', '.join(SAVED_SEARCHES)}"
    )
    sql_parser.add_argument(
        "--parquet", action="store_true", help="the input holds Parquet tables"
    )
    sql_parser.add_argument(
        "-p",
        "--parameter",
        nargs=2,
        action="append",
        metavar=("NAME[:TYPE]", "VALUE"),
        help=f"a value for :NAME; the types are {', '.join(PARAMETER_TYPES)} (default: text)",
    )

    query_parser = add_command("query", _run_query, dialect_options=False)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    return parser


def _get_dialect(args: Namespace) -> Dialect:
    return Dialect(args.escape, tuple(args.single_line))


def _parse_parameter(declaration: str, raw_value: str) -> tuple[str, object]:
    name, _, type_name = declaration.partition(":")
    try:
        return name, PARAMETER_TYPES[type_name or "text"](raw_value)
    except (KeyError, ValueError, InvalidOperation) as error:
        raise SystemExit(
            f"lodgelens: cannot read {raw_value!r} as {declaration}"
        ) from error


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the standing reports."""
    report = REPORTS[args.name](spark, args.input, _get_dialect(args))
    return report.orderBy(report.columns[:3])


def _run_keywords(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the 100 terms that set a listing or a neighbourhood apart."""
    if args.listing is not None:
        job, target = keywords.for_listing, args.listing
    elif args.neighbourhood is not None:
        job = keywords.for_neighbourhood
        target = args.neighbourhood
    else:
        job = keywords.among_neighbourhoods
        target = args.among_neighbourhoods
    return job(spark, args.input, target, args.output, _get_dialect(args)).orderBy(
        "rank"
    )


def _run_alternatives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the nearby affordable listings that share most amenities with one listing."""
    rules = CandidateRules(
        flag=args.flag,
        whole_multiples=args.whole_multiples,
        include_anchor=args.include_anchor,
    )
    request = (args.listing_id, args.date, args.percent, args.km, args.count)
    ranking = alternatives.recommend(
        spark, args.input, *request, args.output, rules, _get_dialect(args)
    )
    return ranking.orderBy("rank")


def _run_neighbourhoods(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the neighbourhood map that follows from the drawn boundaries."""
    return neighbourhoods.write_neighbourhood_mapping(
        spark, args.input, args.output, _get_dialect(args)
    )


def _run_convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store all four text tables unchanged, and report control totals. Safe to rerun."""
    totals = conversion.convert_delivery(
        spark, args.input, args.output, _get_dialect(args)
    )
    return totals.orderBy("table_name", "column_name")


def _run_load_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the listings file into a typed table."""
    return loading.load_listings(spark, args.input, args.output, _get_dialect(args))


def _run_load_calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the calendar file into a table stored by date. Safe to rerun."""
    return loading.load_calendar(
        spark, args.input, args.output, args.delivery, _get_dialect(args)
    )


def _run_load_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the files in input/review_files into a typed table. Safe to rerun."""
    return loading.load_review_files(spark, f"{args.input}/review_files", args.output)


def _run_merge_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge later scrapes into the stored listings and their vocabulary. Safe to rerun."""
    store = ListingStore(spark, f"{args.output}/listings")
    store.initialise(ParquetTables(spark, args.input).listings)
    store.merge(typed_listings(spark.read.parquet(args.updates)))
    StoredVocabulary(spark, f"{args.output}/vocabulary", store).catch_up()
    return store.current()


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Let a streaming job work through what has landed in a folder since its last run."""
    job = STREAMING_JOBS[args.name](
        ParquetTables(spark, args.input), f"{args.output}/{args.name}"
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(job.watch(args.inbox), **trigger).awaitTermination()
    return job.result()


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL with :named parameters over the delivered tables."""
    raw_tables = RawTables(spark, args.input, _get_dialect(args))
    tables = ParquetTables(spark, args.input) if args.parquet else raw_tables
    views = build_analyst_views(
        tables.listings,
        tables.calendar if tables.has("calendar_days") else None,
        tables.reviews if tables.has("reviews") else None,
    )
    parameters = dict(
        _parse_parameter(*parameter) for parameter in args.parameter or []
    )
    return run_sql(
        views, SAVED_SEARCHES.get(args.statement, args.statement), parameters
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return all_queries()[args.name](spark, args.input)
