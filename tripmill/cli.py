"""Land, load and report on monthly trip feeds."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import feed_text
from tripmill.frames import create_literal_df
from tripmill.functions.calendar import DEFAULT_SEASONS, build_seasons
from tripmill.months import Month
from tripmill.plans import tables
from tripmill.plans.cleaning import CleaningOptions
from tripmill.plans.export import export_trips
from tripmill.plans.landing import build_file_manifest, import_monthly_files, land_feed
from tripmill.plans.loading import TripLoader
from tripmill.plans.options import OptionsMismatchError
from tripmill.plans.refresh import refresh
from tripmill.plans.star import StarSchema
from tripmill.queries.catalog import QUERIES
from tripmill.reports import questions
from tripmill.reports.catalog import REPORTS
from tripmill.services import SERVICES, get_services_by_name
from tripmill.sources.csv_files import read_zones
from tripmill.sources.feed_folder import decompress_folder
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming import ingest

_TRIP_SERVICES = [service.name for service in SERVICES]

_FEED_VIEWS = {
    "preview": feed_text.preview_rows,
    "types": feed_text.infer_column_types,
    "drift": feed_text.header_drift,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The session takes its master and settings from `spark-submit`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        result_df = args.run(
            SparkSession.builder.appName("tripmill").getOrCreate(), args
        )
    except OptionsMismatchError as exc:
        raise SystemExit(f"{exc}; name no options to use the table's own") from None
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look into a folder of gzip CSV files before landing it."""
    decompressed = decompress_folder(spark, args.feed)
    expected = (get_services_by_name(args.services), args.years)
    if args.show == "files":
        return feed_text.inspect_files(*decompressed, *expected)
    if args.show == "manifest":
        return build_file_manifest(*decompressed, *expected)
    return _FEED_VIEWS[args.show](*decompressed)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land published CSV files in the lake."""
    files = land_feed(
        args.feed,
        Lake(spark, args.lake),
        get_services_by_name(args.services),
        args.years,
    )
    _exit_if_rejected(
        [f"{file.name} (no valid gzip)" for file in files if not file.readable]
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Take over a lake of one Parquet file per month, whose schemas may differ."""
    import_monthly_files(
        args.source, Lake(spark, args.lake), get_services_by_name(args.services)
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the lake's new files into the warehouse, and show the size of each table."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.database, args.location)
    rejected_files = tables.load_services(
        args.services,
        lake,
        warehouse,
        _get_cleaning_options(args),
        reload=args.reload,
        strict=args.strict,
    )
    _exit_if_rejected(
        [
            f"{name} {month} ({reason})"
            for (name, month), reason in rejected_files.items()
        ]
    )
    return tables.get_table_sizes(warehouse, args.services)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land and load the CSV files whose content is new, and store fresh answers."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.database, args.location)
    actions = refresh(args.feed, lake, warehouse, _get_cleaning_options(args))
    rows = [(name, str(month), action) for (name, month), action in actions.items()]
    _exit_if_rejected([" ".join(row) for row in rows if row[-1] == "unreadable"])
    return create_literal_df(
        spark, rows, dict.fromkeys(["service", "month", "action"], "string")
    )


def _relabel_seasons(spark: SparkSession, args: Namespace) -> None:
    """Move the loaded tables, and all later loads, to the seasons of other years."""
    warehouse = _open_loaded_warehouse(spark, args)
    for service in get_services_by_name(args.services):
        TripLoader(warehouse, service).switch_seasons(
            build_seasons(args.first, args.last)
        )


def _publish_star_schema(spark: SparkSession, args: Namespace) -> None:
    """Publish the loaded trips as a fact table with zone, date and base dimensions."""
    zones_df = read_zones(spark, Lake(spark, args.lake).zone_file)
    StarSchema(_open_loaded_warehouse(spark, args)).publish(zones_df)


def _ingest_new_files(spark: SparkSession, args: Namespace) -> None:
    """Land and load the CSV files that were published since the last run."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.database, args.location)
    landing_query = ingest.land_arrivals(
        args.feed, lake, f"{args.checkpoint}/landing", args.every
    )
    if not args.every:
        landing_query.awaitTermination()
    loading_query = ingest.load_arrivals(
        lake,
        warehouse,
        SERVICES,
        f"{args.checkpoint}/loading",
        args.every,
        options=_get_cleaning_options(args),
    )
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        loading_query.awaitTermination()


def _compute_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the four standing questions from the loaded tables."""
    warehouse = _open_loaded_warehouse(spark, args)
    return (
        questions.rankings(warehouse)
        if args.rankings
        else questions.compute_answers(warehouse)
    )


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the loaded tables."""
    report = REPORTS[args.name]
    inputs = [
        tables.read_stored_trips(_open_loaded_warehouse(spark, args), report.services)
    ]
    if report.needs_zones:
        inputs.append(read_zones(spark, Lake(spark, args.lake).zone_file))
    return report.plan(*inputs)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a loaded table as monthly gzip CSV files."""
    trips_df = _open_loaded_warehouse(spark, args).read(
        tables.TABLE_NAMES[args.service]
    )
    export_trips(trips_df, args.folder)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a self-contained query on a folder of delivered tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _open_loaded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.database, args.location)
    if not warehouse.exists():
        raise SystemExit(
            f"nothing has been loaded into {args.database} at {warehouse.location}"
        )
    tables.register_tables(warehouse)
    return warehouse


def _exit_if_rejected(rejected_files: Sequence[str]) -> None:
    if rejected_files:
        raise SystemExit(f"done, but refused: {', '.join(sorted(rejected_files))}")


def _get_cleaning_options(args: Namespace) -> CleaningOptions | None:
    """Return cleaning options from the CLI flags, or None to use each table's stored options."""
    if not (args.season_years or args.complete_rows_only or args.legacy_values):
        return None
    return CleaningOptions(
        seasons=(
            build_seasons(*args.season_years) if args.season_years else DEFAULT_SEASONS
        ),
        complete_rows_only=args.complete_rows_only,
        legacy_values=args.legacy_values,
    )


def _build_parser() -> argparse.ArgumentParser:
    feed, lake, warehouse, cleaning, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    feed.add_argument("--feed", required=True, help="folder of published CSV files")
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    warehouse.add_argument(
        "--database", required=True, help="database of the loaded tables"
    )
    warehouse.add_argument(
        "--location", help="its folder; by default in Spark's warehouse folder"
    )
    cleaning.add_argument(
        "--season-years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="label these years",
    )
    cleaning.add_argument(
        "--complete-rows-only", action="store_true", help="drop rows with nulls"
    )
    cleaning.add_argument(
        "--legacy-values", action="store_true", help="suit older readers"
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("inspect", _inspect, feed, output)
    add_arg("--show", choices=["files", "manifest", *_FEED_VIEWS], default="files")
    add_arg("--services", nargs="+", choices=_TRIP_SERVICES, default=_TRIP_SERVICES)
    add_arg(
        "--years",
        nargs="+",
        type=int,
        default=(),
        help="expect all months of these years",
    )

    add_arg = add_command("land", _land, feed, lake)
    add_arg("--services", nargs="+", choices=_TRIP_SERVICES, default=_TRIP_SERVICES)
    add_arg("--years", nargs="+", type=int, required=True)

    add_arg = add_command("import", _import, lake)
    add_arg(
        "--source", required=True, help="folder that holds {service}/{year}/*.parquet"
    )
    add_arg("--services", nargs="+", choices=_TRIP_SERVICES, default=_TRIP_SERVICES)

    add_arg = add_command("load", _load, lake, warehouse, cleaning, output)
    add_arg(
        "--services",
        nargs="+",
        choices=tables.TABLE_NAMES,
        default=list(tables.TABLE_NAMES),
    )
    add_arg(
        "--reload",
        nargs="+",
        type=Month.parse,
        default=(),
        metavar="YYYY-MM",
        help="load anew",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="refuse faulty files instead of quarantining rows",
    )

    add_command("refresh", _refresh, feed, lake, warehouse, cleaning, output)
    add_command("star", _publish_star_schema, lake, warehouse)

    add_arg = add_command("relabel", _relabel_seasons, warehouse)
    add_arg("first", type=int, help="first year to have seasons")
    add_arg("last", type=int, help="last year to have seasons")
    add_arg("--services", nargs="+", choices=_TRIP_SERVICES, default=_TRIP_SERVICES)

    add_arg = add_command("follow", _ingest_new_files, feed, lake, warehouse, cleaning)
    add_arg(
        "--checkpoint",
        required=True,
        help="folder that keeps the progress between runs",
    )
    add_arg(
        "--every",
        help="keep running and look again at this interval, such as '5 minutes'",
    )

    add_arg = add_command("answers", _compute_answers, warehouse, output)
    add_arg(
        "--rankings", action="store_true", help="show every label, not only the winners"
    )

    add_arg = add_command("report", _run_report, lake, warehouse, output)
    add_arg("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))

    add_arg = add_command("export", _export, warehouse)
    add_arg("service", choices=_TRIP_SERVICES)
    add_arg("folder", help="a folder that does not exist yet")

    add_arg = add_command("query", _run_query, output)
    add_arg("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    add_arg("data_dir")
    return parser
