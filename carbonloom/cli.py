"""Load and look after a warehouse of emission factors and CO2e estimates."""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonloom import settings
from carbonloom.jobs.catch_up import catch_up_from_responses, run_catch_up
from carbonloom.jobs.compaction import run_compaction
from carbonloom.jobs.dashboard import publish_dashboard, run_dashboard
from carbonloom.jobs.extract import (
    ExtractionFailed,
    require_success,
    resume_extract,
    run_extract,
)
from carbonloom.jobs.gold import run_gold
from carbonloom.jobs.landing import land_documents
from carbonloom.jobs.mirror import run_mirror
from carbonloom.jobs.refresh import refresh_charts
from carbonloom.jobs.restatement import run_restatement
from carbonloom.jobs.transform import run_transform
from carbonloom.plans.feeds import FEEDS
from carbonloom.quality.integrity import check_warehouse
from carbonloom.runtime import materialize
from carbonloom.sources.client import TOKEN_ENV_VAR, ServiceClient
from carbonloom.sources.database import Database
from carbonloom.sources.dataset import Dataset
from carbonloom.sources.export import publish_facts, republish_year
from carbonloom.sources.lookups import list_sectors, read_countries
from carbonloom.sources.service import LiveService, SavedService, Service
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.inventory import count_rows
from carbonloom.warehouse.tables import LAYERS


def _build_extract_options(args: Namespace) -> settings.ExtractOptions:
    return settings.ExtractOptions(
        data_version=args.data_version, record_cap=args.record_cap
    )


def _build_live_service(args: Namespace, run_id: int) -> LiveService:
    return LiveService(
        ServiceClient(args.url.rstrip("/"), args.callers), run_id, args.archive
    )


def _build_service(spark: SparkSession, args: Namespace) -> Service:
    if args.url:
        return _build_live_service(
            args, args.run_id if args.resume is None else args.resume
        )
    saved = Dataset(spark, args.saved)
    service = SavedService(saved.search_responses, saved.estimate_responses)
    return service if args.resume is None else service.of_run(args.resume)


def _extract(warehouse: Warehouse, args: Namespace) -> DataFrame:
    service = _build_service(warehouse.spark, args)
    sectors = list_sectors(warehouse.spark, args.sectors)
    if args.resume is None:
        runs = run_extract(
            warehouse, service, sectors, _build_extract_options(args), resumable=True
        )
    else:
        runs = resume_extract(
            warehouse, service, args.resume, sectors, _build_extract_options(args)
        )
    runs.show(args.rows)
    return runs


def setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the layers, their tables and the reporting view where absent."""
    warehouse.setup()


def land(warehouse: Warehouse, args: Namespace) -> None:
    """Append the raw_factors and raw_estimates tables of a folder to bronze."""
    for feed in FEEDS:
        land_documents(
            warehouse, feed, Dataset(warehouse.spark, args.folder).bronze(feed)
        )


def extract(warehouse: Warehouse, args: Namespace) -> None:
    """Land factors and estimates from the live service or from saved calls; fail if a run does."""
    require_success(_extract(warehouse, args))


def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Get the estimates that silver's energy factors still lack, and reload silver and gold."""
    options = _build_extract_options(args)
    if args.saved:
        replies = Dataset(warehouse.spark, args.saved).table("request_replies")
        countries = read_countries(warehouse.spark, args.countries)
        sent = catch_up_from_responses(
            warehouse, replies, countries, options, args.source_code
        )
        sent.groupBy().sum("waiting_factors", "gained_estimates", "gained_facts").show()
        return
    runs = run_catch_up(warehouse, _build_live_service(args, args.run_id), options)
    runs.show(args.rows)
    transform(warehouse, args)
    gold(warehouse, args)
    require_success(runs)


def transform(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the new bronze loads into silver."""
    run_transform(warehouse, read_countries(warehouse.spark, args.countries))


def gold(warehouse: Warehouse, args: Namespace) -> None:
    """Extend the dimensions and the fact table from silver."""
    run_gold(warehouse, args.source_code)


def run(warehouse: Warehouse, args: Namespace) -> None:
    """Run extract, transform and gold in order; fail at the end if an extraction run did."""
    runs = _extract(warehouse, args)
    transform(warehouse, args)
    gold(warehouse, args)
    require_success(runs)


def restate(warehouse: Warehouse, args: Namespace) -> None:
    """Update, add and withdraw facts to follow the corrections in later documents."""
    countries = read_countries(warehouse.spark, args.countries)
    run_restatement(warehouse, countries, args.source_code).groupBy(
        "action"
    ).count().show()


def dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Show the filter options, the chart and its report rows, and save them in full if asked to."""
    selection = settings.Selection(tuple(args.country), args.sector, args.year)
    shown = run_dashboard(warehouse, selection)
    if args.output:
        shown.write(args.output)
    for table in (
        shown.options.orderBy("facet", "sort_order", "value"),
        shown.chart,
        shown.rows,
    ):
        table.show(args.rows, truncate=False)


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write the dashboard's options, and its table and chart for every sector and year."""
    publish_dashboard(warehouse, args.folder, args.country)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge each table's small files, and give it as many buckets as its size calls for."""
    run_compaction(warehouse)


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Fold the new facts into the stored report and charts."""
    refresh_charts(warehouse)


def check(warehouse: Warehouse, args: Namespace) -> None:
    """Show the rows of every table, and fail if the star schema breaks one of its keys."""
    count_rows(warehouse).show(truncate=False)
    violations = materialize(check_warehouse(warehouse))
    if count := violations.count():
        violations.show(args.rows, truncate=False)
        raise SystemExit(f"{count} key violations")


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the facts in a new folder, with one subfolder per year, or one year of it anew."""
    if args.year is None:
        publish_facts(warehouse.facts(), args.folder)
    else:
        republish_year(warehouse.facts(), args.folder, args.year)


def mirror(warehouse: Warehouse, args: Namespace) -> None:
    """Copy silver and gold, with keys and report, to the database that the environment names."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit("set DB_URL, or DB_HOST and DB_NAME")
    run_mirror(warehouse, database)


def truncate(warehouse: Warehouse, args: Namespace) -> None:
    """Empty the tables of a layer."""
    warehouse.truncate(args.layer)


def reset(warehouse: Warehouse, args: Namespace) -> None:
    """Drop the tables of a layer and create them anew."""
    warehouse.reset(args.layer)


def _build_service_parser() -> ArgumentParser:
    defaults = settings.DEFAULT_OPTIONS
    parser = ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help=f"the live service; its token is read from {TOKEN_ENV_VAR}"
    )
    source.add_argument(
        "--saved", metavar="FOLDER", help="replay the calls saved in this folder"
    )
    parser.add_argument(
        "--archive", metavar="FOLDER", help="save the live calls in this folder"
    )
    parser.add_argument("--run-id", type=int, default=int(time.time()))
    parser.add_argument("--callers", type=int, default=ServiceClient.callers)
    parser.add_argument("--sectors", nargs="+", default=settings.SECTORS)
    parser.add_argument("--data-version", default=defaults.data_version)
    parser.add_argument(
        "--record-cap", type=int, help="stop each sector here; by default, never"
    )
    return parser


def _build_parent_parser(*names: str, **details: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*names, **details)
    return parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="carbonloom", description=__doc__)
    parser.add_argument(
        "--warehouse", default="carbon", help="prefix of the three databases"
    )
    parser.add_argument("--location", help="where new databases keep their tables")
    parser.add_argument(
        "--buckets", type=int, help="buckets that silver and the facts start with"
    )
    parser.add_argument(
        "--file-bytes", type=int, help="what one file or bucket should hold"
    )
    parser.add_argument(
        "--rows", type=int, default=250, help="rows to print of a result"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable[[Warehouse, Namespace], None], *arguments: ArgumentParser
    ) -> None:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=arguments
        )
        command.set_defaults(action=action)

    chosen = settings.DEFAULT_SELECTION
    service = _build_service_parser()
    countries = _build_parent_parser(
        "--countries", required=True, help="Parquet table or iso_3166-1.json"
    )
    source_code = _build_parent_parser(
        "--source-code", default=settings.SOURCE_SYSTEM_CODE
    )
    resume = _build_parent_parser(
        "--resume", type=int, metavar="RUN_ID", help="finish this failed run"
    )
    folder = _build_parent_parser("folder")
    layer = _build_parent_parser("layer", choices=LAYERS)

    add(setup)
    add(land, folder)
    add(extract, service, resume)
    add(catch_up, service, countries, source_code)
    add(transform, countries)
    add(gold, source_code)
    add(run, service, resume, countries, source_code)
    add(restate, countries, source_code)
    add(
        dashboard,
        _build_parent_parser("--country", nargs="*", default=chosen.countries),
        _build_parent_parser("--sector", default=chosen.sector),
        _build_parent_parser("--year", type=int, default=chosen.year),
        _build_parent_parser(
            "--output", metavar="FOLDER", help="save the three results here, as Parquet"
        ),
    )
    add(
        publish,
        folder,
        _build_parent_parser("--country", nargs="*", help="by default, all"),
    )
    add(compact)
    add(refresh)
    add(check)
    add(
        export,
        folder,
        _build_parent_parser(
            "--year", type=int, help="replace this year of the export"
        ),
    )
    add(mirror)
    add(truncate, layer)
    add(reset, layer)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The tables are registered in the Hive metastore, so they outlast it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carbonloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("carbonloom").enableHiveSupport().getOrCreate()
    warehouse = Warehouse(
        spark, args.warehouse, args.location, args.buckets, args.file_bytes
    )
    try:
        args.action(warehouse, args)
    except ExtractionFailed as failure:
        raise SystemExit(str(failure)) from None
