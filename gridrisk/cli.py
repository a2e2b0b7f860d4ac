"""Command-line interface. The master and cluster settings come from ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridrisk.analytics import dashboard, outages, trends
from gridrisk.functions.scoring import ENERGY_RATE
from gridrisk.functions.times import as_utc
from gridrisk.plans import archive, backfill, daily, gold, landing, silver
from gridrisk.plans.ingestion import DEFAULT_COUNTRY
from gridrisk.quality import suite
from gridrisk.queries.catalog import get_all_queries
from gridrisk.schemas import RAW_LINES
from gridrisk.session import build_session
from gridrisk.sources import json_export
from gridrisk.sources.lake import SOURCES, STATION_SOURCE, WEATHER_SOURCE, Lake, Source
from gridrisk.sources.raw_files import RawFolder
from gridrisk.sources.tables import table_path
from gridrisk.sources.warehouse import HISTORY_TABLE, Warehouse
from gridrisk.streaming.job import BYTES_PER_BATCH, follow
from gridrisk.streaming.raw import RawFileUpsert
from gridrisk.streaming.risk import LiveRisk
from gridrisk.streaming.stations import OutageAlerts, StationRows, StationUpsert
from gridrisk.streaming.weather import SilentZones, WeatherUpsert, WeatherWindows

# Maps each warehouse report name to its input relation and report function.
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "bands": ("fct_risk", dashboard.band_summary),
    "conditions": ("fct_risk", dashboard.condition_summary),
    "top": ("fct_risk", dashboard.riskiest_connections),
    "offline": ("fct_risk", dashboard.offline_list),
    "totals": ("fct_risk", dashboard.headline_totals),
    "priority": ("fct_risk", dashboard.priority_list),
    "regions": ("fct_risk", dashboard.exposure_by_place),
    "zones": ("dim_weather", dashboard.covered_zones),
    "zone-savings": ("stg_ev", dashboard.request_savings),
    "history": (HISTORY_TABLE, trends.first_page),
    "trend": (HISTORY_TABLE, trends.daily_downtime),
    "outages": (HISTORY_TABLE, outages.episodes),
    "losses": (HISTORY_TABLE, outages.losses_by_station),
}

# Maps each streaming job name to its class and the sources whose raw lines it consumes.
STREAMS = {
    "station-rows": (StationRows, [STATION_SOURCE]),
    "connections": (StationUpsert, [STATION_SOURCE]),
    "outage-alerts": (OutageAlerts, [STATION_SOURCE]),
    "weather": (WeatherUpsert, [WEATHER_SOURCE]),
    "weather-windows": (WeatherWindows, [WEATHER_SOURCE]),
    "silent-zones": (SilentZones, [WEATHER_SOURCE]),
    "live-risk": (LiveRisk, SOURCES),
}

_OPTIONS = {
    "--station-feed": {
        "required": True,
        "help": "Parquet table of the registry's listing",
    },
    "--weather-feed": {
        "required": True,
        "help": "Parquet table of the weather service's answers",
    },
    "--raw": {"required": True, "help": "folder of the raw layer"},
    "--cleaned": {"required": True, "help": "folder of the cleaned layer"},
    "--json": {"required": True, "help": "folder of cleaned rows as JSON lines"},
    "--archive": {
        "required": True,
        "help": "folder of the tables of numbered raw lines",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--prefix": {"default": "", "help": "start of the warehouse's schema names"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "UTC date, as YYYY-MM-DD",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--country": {
        "default": DEFAULT_COUNTRY,
        "help": "ISO code of the stations to ingest",
    },
    "--energy-rate": {"type": float, "default": ENERGY_RATE, "help": "revenue per kWh"},
    "--incremental": {
        "action": "store_true",
        "help": "clean only files that the last run lacks",
    },
    "--skip-unreadable": {
        "action": "store_true",
        "help": "warn of damaged raw files and go on",
    },
    "--failures": {"help": "folder in which to keep the rows that break each test"},
    "--batch-bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "input per micro-batch",
    },
    "--stop-after": {"help": "name of the last stage to run"},
    "--select": {
        "nargs": "+",
        "help": "models; 'name+' includes those that depend on it",
    },
    "--condition": {
        "help": "narrow a report on the risk table to one weather condition"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its start)"
    },
    "--folder": {"required": True, "help": "folder in which the job keeps its output"},
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "UTC dates (default: all)",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up)"
    },
    "job": {"choices": STREAMS},
    "report": {"choices": REPORTS},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "see the command 'queries'",
    },
}
_FEED_OPTIONS = (
    "--station-feed --weather-feed --country --incremental --skip-unreadable"
)
_LAKE_OPTIONS = "--raw --cleaned"
_WAREHOUSE_OPTIONS = "--warehouse --prefix"


def run_daily(spark: SparkSession, args: Namespace) -> suite.ValidationResult | None:
    """Run the whole daily job; to resume a stopped run, repeat it with its --run-at."""
    return daily.run_daily(
        _create_lake(spark, args),
        _open_warehouse(spark, args),
        _read_feeds(spark, args),
        _resolve_run_at(args),
        energy_rate=args.energy_rate,
        country=args.country,
        incremental=args.incremental,
        stop_after=args.stop_after,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest and clean both sources."""
    lake = _create_lake(spark, args)
    feeds = _read_feeds(spark, args)
    daily.refresh_lake(
        lake, feeds, _resolve_run_at(args), args.country, args.incremental
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw files of both sources, however they were landed."""
    lake = _create_lake(spark, args)
    run_at = _resolve_run_at(args)
    silver.clean_stations(lake, run_at, args.incremental)
    silver.clean_weather(lake, run_at, args.incremental)


def archive_lines(spark: SparkSession, args: Namespace) -> None:
    """Add a date's new raw files to the tables station_lines and weather_lines."""
    for source in SOURCES:
        archive.archive_date(
            _create_lake(spark, args),
            source,
            args.date,
            _get_archive_path(args, source),
        )


def archive_new_lines(spark: SparkSession, args: Namespace) -> None:
    """Archive new raw files for all dates, including late-arriving files."""
    for source in SOURCES:
        archive.archive_new_files(
            _create_lake(spark, args), source, _get_archive_path(args, source)
        )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a date's cleaned rows as JSON lines."""
    for source in SOURCES:
        runs = _create_lake(spark, args).cleaned_runs(source, args.date)
        json_export.export_runs(runs, source, args.json)


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the landing tables with a date's cleaned rows."""
    warehouse = _open_warehouse(spark, args)
    for source in SOURCES:
        landing.load(
            warehouse, source, _create_lake(spark, args).cleaned_runs(source, args.date)
        )


def load_json(spark: SparkSession, args: Namespace) -> None:
    """Replace the landing tables with a date's cleaned rows, read from JSON lines."""
    warehouse = _open_warehouse(spark, args)
    for source in SOURCES:
        df = json_export.read_export(spark, source, args.json, args.date)
        landing.load(warehouse, source, df)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicates from the landing tables."""
    warehouse = _open_warehouse(spark, args)
    for source in SOURCES:
        landing.repair(warehouse, source)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build all models, or those selected."""
    gold.build_models(
        _open_warehouse(spark, args),
        _resolve_run_at(args),
        args.energy_rate,
        args.select,
    )


def check(spark: SparkSession, args: Namespace) -> suite.ValidationResult:
    """Run the data tests of all models, or of those selected."""
    rules = suite.select_rules(gold.select_models(args.select))
    warehouse = _open_warehouse(spark, args)
    if args.failures:
        models = {rule.model: warehouse.table(rule.model) for rule in rules}
        suite.store_failures(models, args.failures, rules)
    return suite.check_warehouse(warehouse, rules)


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the warehouse's relations with their sizes."""
    return _open_warehouse(spark, args).inventory()


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse, discarding its history."""
    Warehouse(spark, args.warehouse, args.prefix).reset()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a built warehouse."""
    relation, build_report = REPORTS[args.report]
    df = _open_warehouse(spark, args).table(relation)
    if args.condition is not None:
        if relation != "fct_risk":
            raise SystemExit(
                f"The report {args.report} cannot be narrowed by --condition."
            )
        df = dashboard.filter_by_condition(df, args.condition)
    return build_report(df)


def backfill_days(spark: SparkSession, args: Namespace) -> None:
    """Backfill daily risk scores from the archived raw lines."""
    lines = (
        archive.read_archive(spark, _get_archive_path(args, source))
        for source in SOURCES
    )
    backfill.backfill_risk(*lines, args.folder, args.days, args.energy_rate)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the archived raw lines, resuming from its checkpoint."""
    job_class, sources = STREAMS[args.job]
    job = job_class(spark, args.folder)
    streams = (
        follow(spark, _get_archive_path(args, source), RAW_LINES, args.batch_bytes)
        for source in sources
    )
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def stream_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert into both cleaned tables directly from the raw files as they arrive."""
    job = RawFileUpsert(spark, args.folder)
    streams = (
        RawFolder(spark, args.raw, source.folder).follow(args.batch_bytes)
        for source in SOURCES
    )
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return get_all_queries()[args.query](spark, args.data)


_COMMANDS = {
    "daily": (
        run_daily,
        f"{_FEED_OPTIONS} {_LAKE_OPTIONS} {_WAREHOUSE_OPTIONS} --run-at --energy-rate --stop-after",
    ),
    "refresh": (refresh, f"{_FEED_OPTIONS} {_LAKE_OPTIONS} --run-at"),
    "clean": (clean, f"{_LAKE_OPTIONS} --run-at --incremental --skip-unreadable"),
    "archive": (archive_lines, f"{_LAKE_OPTIONS} --archive --date"),
    "archive-new": (archive_new_lines, f"{_LAKE_OPTIONS} --archive"),
    "export": (export, f"{_LAKE_OPTIONS} --json --date"),
    "load": (load, f"{_LAKE_OPTIONS} {_WAREHOUSE_OPTIONS} --date"),
    "load-json": (load_json, f"--json {_WAREHOUSE_OPTIONS} --date"),
    "repair": (repair, _WAREHOUSE_OPTIONS),
    "build": (build, f"{_WAREHOUSE_OPTIONS} --run-at --energy-rate --select"),
    "test": (check, f"{_WAREHOUSE_OPTIONS} --select --failures"),
    "inventory": (inventory, _WAREHOUSE_OPTIONS),
    "reset": (reset, _WAREHOUSE_OPTIONS),
    "report": (report, f"report {_WAREHOUSE_OPTIONS} --condition --output"),
    "backfill": (backfill_days, "--archive --folder --days --energy-rate"),
    "stream": (stream, "job --archive --folder --every --batch-bytes --output"),
    "stream-raw": (stream_raw, "--raw --folder --every --batch-bytes --output"),
    "query": (query, "query --data --output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; the exit status is 1 if it ran data tests and any of them failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in get_all_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridrisk").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    outcome = handler(spark or build_session(), args)
    passed, result = (
        outcome if isinstance(outcome, suite.ValidationResult) else (True, outcome)
    )
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=40)
    return 0 if passed else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gridrisk", description="Weather risk of a charging network."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _resolve_run_at(args: Namespace) -> datetime:
    return as_utc(args.run_at or datetime.now(UTC)).replace(microsecond=0)


def _get_archive_path(args: Namespace, source: Source) -> str:
    return table_path(args.archive, f"{source.name}_lines")


def _read_feeds(spark: SparkSession, args: Namespace) -> daily.Feeds:
    return daily.Feeds(
        spark.read.parquet(args.station_feed), spark.read.parquet(args.weather_feed)
    )


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    skip_unreadable = getattr(args, "skip_unreadable", False)
    return Lake(spark, args.raw, args.cleaned, skip_unreadable=skip_unreadable)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix).open()
