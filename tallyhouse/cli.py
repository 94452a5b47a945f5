"""The command line: one subcommand for each job that a scheduler or an operator would start."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.dates import ISO_FORMAT
from tallyhouse.operators.audit import fanout_report, integrity_report
from tallyhouse.operators.cleaning import CleaningRules
from tallyhouse.operators.features import build_new_customer_features
from tallyhouse.operators.sales import ALL, Selection
from tallyhouse.operators.sampling import SEED
from tallyhouse.operators.segments import DEFAULT_SEGMENT_COUNT
from tallyhouse.plans import clean, dashboard, deliveries, load, mining, refresh, upkeep
from tallyhouse.scratch import staged
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database, read_query
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import (
    ParquetTable,
    publish_table,
    publish_tables_atomically,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import INVALID_FILES_SCHEMA
from tallyhouse.streaming import figures, intake
from tallyhouse.streaming.runner import (
    RewrittenSource,
    StreamChain,
    StreamRun,
    read_parquet_stream,
)

Arguments = argparse.Namespace

_LOAD_POLICIES = {"merge": load.MERGE, "append-by-code": load.APPEND_BY_CODE}
_CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}
_PREVIEW_ROWS = 50

_PATH_ARG_HELP = {
    "export": "Parquet folder of raw lines, with a row_id or a file_name and sheet_row",
    "inbox": "folder into which the files are delivered",
    "cleaned": "CSV folder written by clean or clean-workbooks",
    "lines": "Parquet folder of staged lines",
    "warehouse": "folder of Parquet tables, or a JDBC URL",
    "folder": "folder of the Parquet warehouse",
    "target": "the warehouse to append to: a folder or a JDBC URL",
    "model": "output folder of mine",
    "output": "folder for the result",
    "quarantine": "folder for the list of what was set aside",
    "checkpoint": "folder in which the stream keeps its progress",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = arguments.run(build_session(), arguments)
    except (FileNotFoundError, FileExistsError, RewrittenSource) as wrong_place:
        raise SystemExit(f"tallyhouse: {wrong_place}") from None
    if isinstance(result, StreamingQuery | StreamChain):
        result.awaitTermination()
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a raw export into CSV for the loader."""
    raw = _read(spark, args.export)
    clean.clean_export(raw, args.output, _rules(args), clean.get_order_columns(raw))
    if args.rejects:
        clean.quarantine_rejects(
            raw, args.rejects, _rules(args), clean.get_order_columns(raw)
        )


def _clean_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Clean a folder of spreadsheets, as one batch, into CSV for the loader."""
    inbox = Inbox(args.inbox)
    clean.clean_workbook_folder(
        spark, inbox, args.output, args.quarantine, _rules(args)
    )


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load cleaned lines into the star schema."""
    warehouse = _warehouse(spark, args, args.warehouse, Warehouse.at)
    handed_over, order = clean.read_cleaned(spark, args.cleaned)
    with staged(handed_over) as lines:
        if args.mode == "upsert":
            return load.upsert_batch(lines, warehouse, order).groupBy("action").count()
        outcomes = load.load_batch(lines, warehouse, _LOAD_POLICIES[args.mode], order)
    return upkeep.load_summary(warehouse, outcomes)


def _load_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load each new CSV delivery of a folder once, and keep a ledger of all files."""
    ledger = deliveries.load_deliveries(spark, Inbox(args.inbox), args.folder)
    return ledger.groupBy("status").count()


def _load_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean a folder of spreadsheets and merge it into the star schema."""
    warehouse = _warehouse(spark, args, args.warehouse, Warehouse.at)
    outcomes = refresh.load_workbooks(
        Inbox(args.inbox), warehouse, args.quarantine, _rules(args)
    )
    return upkeep.load_summary(warehouse, outcomes)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean an export, fill a new warehouse and show revenue by country."""
    warehouse = _warehouse(spark, args, args.warehouse, Warehouse.at)
    return refresh.run_initial_load(
        _read_raw_lines(spark, args), warehouse, _rules(args)
    )


def _nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean an export, merge it into the warehouse and publish monthly key figures."""
    warehouse = _warehouse(spark, args, args.warehouse)
    return refresh.run_nightly_load(
        _read_raw_lines(spark, args), warehouse, args.output, _rules(args)
    )


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the data of every dashboard panel for one selection."""
    selection = Selection(args.country, args.product, args.first_day, args.last_day)
    warehouse = _warehouse(spark, args, args.warehouse)
    return dashboard.refresh_panels(warehouse, args.output, selection)["kpis"]


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the flat sales table in one folder per month."""
    export = dashboard.MonthlyExport(
        _warehouse(spark, args, args.warehouse), args.output
    )
    if args.month:
        export.rewrite_month(args.month)
    else:
        export.write_all()


def _mine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Segment the customers, fit the spend model and forecast twelve months."""
    warehouse = _warehouse(spark, args, args.warehouse)
    return mining.mine(warehouse, args.output, args.segments, args.seed)["report"]


def _assign(spark: SparkSession, args: Arguments) -> DataFrame:
    """Place the first-time customers of staged lines into the saved segments."""
    facts = _warehouse(spark, args, args.warehouse).facts.read()
    newcomers = build_new_customer_features(_read(spark, args.lines), facts)
    return publish_table(
        mining.load_segment_model(spark, args.model).assign(newcomers), args.output
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer SQL text over the five warehouse tables."""
    if args.in_database:
        answer = read_query(
            spark, _build_database_config(args, args.warehouse), args.request
        )
    else:
        answer = _warehouse(spark, args, args.warehouse).sql(args.request)
    return publish_table(answer, args.output) if args.output else answer


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check for unknown ids, repeated facts and sales stored under several variants."""
    star = _warehouse(spark, args, args.warehouse).read()
    reports = {"integrity": integrity_report(star), "fanout": fanout_report(star)}
    return publish_tables_atomically(spark, reports, args.output)["integrity"]


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove repeated fact rows, or the surplus variants of sales, and write a log of them."""
    repair = upkeep.remove_fanout if args.fanout else upkeep.remove_repeated_facts
    return publish_table(repair(_warehouse(spark, args, args.warehouse)), args.output)


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the whole warehouse to another, such as a database, and show control totals."""
    target = _warehouse(spark, args, args.target, Warehouse.at)
    upkeep.append_warehouse(_warehouse(spark, args, args.warehouse), target)
    return upkeep.table_profiles(target)


def _stream_workbooks(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Append the lines of arriving spreadsheets to a raw table."""
    lines = ParquetTable(spark, args.output, schemas.WORKBOOK_LINES_SCHEMA)
    quarantine = ParquetTable(spark, args.quarantine, INVALID_FILES_SCHEMA)
    return intake.watch_workbooks(
        Inbox(args.inbox), _build_stream_config(args), lines, quarantine
    )


def _stream_warehouse(spark: SparkSession, args: Arguments) -> StreamChain:
    """Keep the warehouse loaded from arriving spreadsheets, without bad or repeated lines."""
    inbox = Inbox(args.inbox)
    warehouse = Warehouse.at(spark, args.folder)
    return intake.load_arriving_workbooks(
        inbox, _build_stream_config(args), warehouse, args.quarantine, _rules(args)
    )


def _stream_validate(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Check arriving raw lines, passing good ones on and setting the rest aside."""
    raw = read_parquet_stream(spark, args.export, intake.INCOMING_LINES_SCHEMA)
    accepted = ParquetTable(spark, args.output, intake.ACCEPTED_LINES_SCHEMA)
    quarantine = ParquetTable(spark, args.quarantine, intake.QUARANTINED_LINES_SCHEMA)
    return intake.validate_lines(
        raw, _build_stream_config(args), accepted, quarantine, _rules(args)
    )


def _stream_dedup(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Pass on the first arriving line of each customer, time and stock code."""
    kept = ParquetTable(spark, args.output, intake.TYPED_LINES_SCHEMA)
    return intake.drop_repeated_lines(
        _read_lines_stream(spark, args), _build_stream_config(args), kept
    )


def _stream_load(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Load arriving lines into the warehouse."""
    return intake.load_lines(
        _read_lines_stream(spark, args), _build_stream_config(args), args.folder
    )


def _stream_days(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Keep daily revenue current from arriving lines."""
    days = ParquetTable(
        spark, args.output, figures.DAILY_SALES_SCHEMA, keep_versions=args.keep
    )
    return figures.track_daily_sales(
        _read_lines_stream(spark, args), _build_stream_config(args), days
    )


def _stream_countries(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Keep each country's key figures current from arriving lines."""
    countries = ParquetTable(
        spark, args.output, figures.COUNTRY_KPIS_SCHEMA, keep_versions=args.keep
    )
    return figures.track_country_kpis(
        _read_lines_stream(spark, args), _build_stream_config(args), countries
    )


def _stream_products(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Keep each month's best-selling products current as the warehouse gains facts."""
    table = partial(ParquetTable, spark, keep_versions=args.keep)
    totals = table(f"{args.output}/totals", figures.PRODUCT_TOTALS_SCHEMA)
    ranking = table(f"{args.output}/ranking", figures.MONTHLY_RANKING_SCHEMA)
    warehouse = Warehouse.open(spark, args.folder)
    return figures.track_top_products(
        _read_facts_stream(warehouse),
        _build_stream_config(args),
        warehouse,
        totals,
        ranking,
    )


def _stream_customers(spark: SparkSession, args: Arguments) -> StreamChain:
    """Keep the customer features current as the warehouse gains facts."""
    warehouse = Warehouse.open(spark, args.folder)
    features = figures.get_feature_table(spark, args.output)
    return figures.track_customer_features(
        _read_facts_stream(warehouse), _build_stream_config(args), warehouse, features
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Retail sales analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *places: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for place in places:
            added.add_argument(place, help=_PATH_ARG_HELP[place])
        if "warehouse" in places:
            _add_database_options(added)
        if "checkpoint" in places:
            added.add_argument(
                "--every", help='keep running at an interval such as "1 minute"'
            )
        return added

    cleaner = command(_clean, "export", "output")
    cleaner.add_argument(
        "--rejects", help="folder for the dropped lines and their reasons"
    )
    _add_cleaning_options(cleaner)
    _add_cleaning_options(command(_clean_workbooks, "inbox", "output", "quarantine"))

    loader = command(_load, "cleaned", "warehouse")
    loader.add_argument("--mode", choices=[*_LOAD_POLICIES, "upsert"], default="merge")
    command(_load_deliveries, "inbox", "folder")
    _add_cleaning_options(command(_load_workbooks, "inbox", "warehouse", "quarantine"))
    for run, *outputs in ([_build], [_nightly, "output"]):
        whole_run = command(run, "export", "warehouse", *outputs)
        _add_cleaning_options(whole_run)
        whole_run.add_argument(
            "--workbooks",
            metavar="QUARANTINE",
            help="the export is a folder of spreadsheets; list the unusable ones here",
        )

    panels = command(_dashboard, "warehouse", "output")
    panels.add_argument("--country", default=ALL)
    panels.add_argument("--product", default=ALL, help="a product's description")
    panels.add_argument("--first-day", type=date.fromisoformat)
    panels.add_argument("--last-day", type=date.fromisoformat)
    exporter = command(_export, "warehouse", "output")
    exporter.add_argument(
        "--month", type=_month, help="rewrite only this month, given as yyyy-MM"
    )

    miner = command(_mine, "warehouse", "output")
    miner.add_argument("--segments", type=int, default=DEFAULT_SEGMENT_COUNT)
    miner.add_argument("--seed", type=int, default=SEED)
    command(_assign, "lines", "warehouse", "model", "output")

    asker = command(_sql, "warehouse")
    asker.add_argument("request", help="a query in Spark SQL")
    asker.add_argument(
        "--output", help="folder for the whole answer; the screen shows a preview"
    )
    asker.add_argument(
        "--in-database", action="store_true", help="let the database run it instead"
    )
    command(_audit, "warehouse", "output")
    repairer = command(_repair, "warehouse", "output")
    repairer.add_argument(
        "--fanout", action="store_true", help="undo loads by stock code instead"
    )
    command(_publish, "warehouse", "target")

    command(_stream_workbooks, "inbox", "output", "quarantine", "checkpoint")
    _add_cleaning_options(
        command(_stream_validate, "export", "output", "quarantine", "checkpoint")
    )
    _add_cleaning_options(
        command(_stream_warehouse, "inbox", "folder", "quarantine", "checkpoint")
    )
    command(_stream_dedup, "lines", "output", "checkpoint")
    command(_stream_load, "lines", "folder", "checkpoint")
    command(_stream_customers, "folder", "output", "checkpoint")
    rewriting = {
        _stream_days: "lines",
        _stream_countries: "lines",
        _stream_products: "folder",
    }
    for run, source in rewriting.items():
        tracker = command(run, source, "output", "checkpoint")
        tracker.add_argument(
            "--keep", type=int, help="how many of this run's old versions to keep"
        )
    return parser


def _add_cleaning_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="last date kept; default now"
    )
    command.add_argument(
        "--date-layout", action="append", help=f"repeatable; default {ISO_FORMAT}"
    )


def _add_database_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--db-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "STORED_AS"),
        help="a column that the database spells differently; repeatable",
    )
    command.add_argument(
        "--db-ids", action="store_true", help="the database gives out its own ids"
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _rules(args: Arguments) -> CleaningRules:
    return CleaningRules(
        as_of=args.as_of, date_layouts=args.date_layout or [ISO_FORMAT]
    )


def _warehouse(
    spark: SparkSession,
    args: Arguments,
    location: str,
    in_folder: Callable = Warehouse.open,
) -> Warehouse:
    if not location.startswith("jdbc:"):
        return in_folder(spark, location)
    return Warehouse.in_database(spark, _build_database_config(args, location))


def _build_database_config(args: Arguments, url: str) -> Database:
    # The login comes from the environment, as a command line is visible to other users.
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(
        url, login, column_names=dict(args.db_column), generates_ids=args.db_ids
    )


def _read_raw_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.workbooks:
        return clean.ingest_workbooks(spark, Inbox(args.export), args.workbooks).lines
    return _read(spark, args.export)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path, recursiveFileLookup=True)


def _build_stream_config(args: Arguments) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _read_lines_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet_stream(spark, args.lines, intake.TYPED_LINES_SCHEMA)


def _read_facts_stream(warehouse: Warehouse) -> DataFrame:
    return read_parquet_stream(
        warehouse.spark, warehouse.facts.folder.path, schemas.SALES_FACT_SCHEMA
    )
