"""Leak and irregular-use analytics for water networks, on Apache Spark."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from caudal.jobs.client import write_client_view, write_forecast
from caudal.jobs.leads import LeadStore
from caudal.jobs.loads import CurrentReadings, CurrentReports, ZoneStatus
from caudal.jobs.master import IncrementalMaster, write_master
from caudal.jobs.publish import publish, published_table
from caudal.jobs.refresh import STAGES, Refresh, StageFailed
from caudal.jobs.reports import REPORTS, write_report
from caudal.jobs.scoring import load_models, score_master, train_models
from caudal.jobs.validation import validate_consumption
from caudal.plans.finance import DEFAULT_TARIFF
from caudal.plans.master import build_activity, build_master_table
from caudal.plans.scoring import ScoringConfig
from caudal.queries.catalog import discover_queries, parse_query_parameters
from caudal.session import build_session, build_local_session, scratch
from caudal.sources.datasets import Dataset, read_any_format
from caudal.sources.exports import CsvExport, export_csv
from caudal.sources.tables import LoadId, Table
from caudal.streaming.balance import StreamingBillingTotals, LiveLosses
from caudal.streaming.faults import DailyReports, ReportBursts
from caudal.streaming.feeds import run_available_now, read_file_stream
from caudal.streaming.leads import LiveLeads
from caudal.streaming.meters import MeterAlerts
from caudal.streaming.reservoirs import ReservoirLevels
from caudal.streaming.zones import LiveMaster, LiveRisk

PATH_HELP = {
    "data": "folder with the source tables, as NAME.parquet or NAME.csv",
    "out": "where to write",
    "master": "a written master table",
    "results": "the written results of the command 'score'",
    "models": "folder of the saved models",
    "table": "a stored table",
    "inbox": "folder where Parquet files land, in one subfolder per table",
}
STORES = {
    "consumo": CurrentReadings,
    "reportes": CurrentReports,
    "anomalias": ZoneStatus,
}
STREAMS = {
    "master": LiveMaster,
    "risk": LiveRisk,
    "billing": StreamingBillingTotals,
    "losses": LiveLosses,
    "daily-reports": DailyReports,
    "bursts": ReportBursts,
    "alerts": MeterAlerts,
    "reservoirs": ReservoirLevels,
    "leads": LiveLeads,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("caudal").setLevel(logging.INFO)
    try:
        spark = build_local_session() if options.local else build_session()
        with scratch(spark):
            options.run(spark, options)
    except (OSError, ValueError, StageFailed, PySparkException) as error:
        print(f"caudal: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="caudal", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="set Spark up for this machine alone"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *paths: str, kinds: Sequence[str] = ()
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if kinds:
            command.add_argument(
                "kind", choices=kinds, metavar="NAME", help=", ".join(kinds)
            )
        for path in paths:
            command.add_argument(path, help=PATH_HELP[path])
        if "data" in paths and run is not _query:
            source_help = "a source table that lies elsewhere or has another name"
            command.add_argument(
                "--source", action="append", metavar="NAME=PATH", help=source_help
            )
        return command

    add_command("build-master", _build_master, "data", "out")
    update_cmd = add_command("update-master", _update_master, "data", "out")
    score_cmd = add_command("score", _score, "master", "out")
    publish_cmd = add_command("publish", _publish, "results", "table")
    refresh_cmd = add_command("refresh", _refresh, "data", "out")
    train_cmd = add_command("train", _train, "data", "models")
    rate_cmd = add_command("rate", _predict, "data", "models", "out")
    report_cmd = add_command("report", _write_reports, "data", "out")
    view_cmd = add_command("client-view", _write_client_view, "data", "out")
    forecast_cmd = add_command("forecast", _forecast, "data", "out")
    add_command("validate", _validate, "data", "out")
    add_command("merge", _merge, "data", "table", kinds=list(STORES))
    add_command("leads", _leads, "data", "out")
    stream_cmd = add_command(
        "stream", _stream, "data", "inbox", "out", kinds=list(STREAMS)
    )
    query_cmd = add_command("query", _query, "data", kinds=list(discover_queries()))
    show_cmd = add_command("show", _show, "table")
    add_command("superseded", _list_superseded, "table")

    for command in (score_cmd, refresh_cmd, train_cmd):
        for field in fields(ScoringConfig):
            flag = "--" + field.name.replace("_", "-")
            default = field.default
            command.add_argument(
                flag, type=field.type, default=default, help=f"default: {default}"
            )
    for command in (publish_cmd, refresh_cmd):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, help="UTC; default: now"
        )
    for command in (train_cmd, rate_cmd):
        command.add_argument("--year", type=int, help="default: all years")
    for command in (query_cmd, show_cmd):
        command.add_argument(
            "--out", help="write all rows here as CSV instead of showing the first"
        )
    for command in (refresh_cmd, view_cmd):
        command.add_argument(
            "--tariff", type=float, default=DEFAULT_TARIFF, help="price per m³"
        )
    update_cmd.add_argument(
        "--load", required=True, help="a name; a load is only ever applied once"
    )
    refresh_cmd.add_argument("--until", choices=STAGES, default=STAGES[-1])
    forecast_cmd.add_argument(
        "--cut-off", type=date.fromisoformat, required=True, help="first period"
    )
    query_cmd.add_argument(
        "--set", action="append", metavar="NAME=VALUE", help="a query's parameter"
    )
    report_cmd.add_argument("--only", action="append", choices=list(REPORTS))
    stream_cmd.add_argument(
        "--year", type=int, default=date.today().year, help="for risk and alerts"
    )
    stream_cmd.add_argument("--models", help="for risk")
    stream_cmd.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    return parser


def _build_master(spark: SparkSession, options: Namespace) -> None:
    """Build the zone master table from the source tables."""
    _print_output_path(write_master(_load_dataset(spark, options), options.out))


def _update_master(spark: SparkSession, options: Namespace) -> None:
    """Apply the dataset's consumption and reports to a master table as one incremental load."""
    dataset = _load_dataset(spark, options)
    master = IncrementalMaster(dataset, options.out)
    master.apply(
        build_activity(*dataset.read_all("consumo", "reportes")), LoadId(options.load)
    )
    _print_output_path(master.master.log)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Cluster the zones in the master table, flag outliers and classify risk."""
    result = score_master(spark, options.master, options.out, _settings(options))
    print(f"Detection confidence: {result.confidence}")
    _print_output_path(result.results)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the dashboard table with the scored zones."""
    table = published_table(spark, options.table)
    publish(read_any_format(spark, options.results), table, options.run_time)
    _print_output_path(table)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Build, score and publish, skipping the stages that are up to date."""
    refresh = Refresh(_load_dataset(spark, options), options.out, _settings(options))
    refresh.run(options.until, options.run_time)
    refresh.figures(options.tariff).show()


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit the zone models and save them."""
    master_df = build_master_table(_load_dataset(spark, options), options.year)
    train_models(master_df, options.models, _settings(options))


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Score zones with saved models."""
    models = load_models(spark, options.models)
    _show_or_export(
        models.rate(build_master_table(_load_dataset(spark, options), options.year)),
        options,
    )


def _write_reports(spark: SparkSession, options: Namespace) -> None:
    """Write the storage trend, network efficiency and map layer reports."""
    for name in options.only or REPORTS:
        _print_output_path(
            write_report(_load_dataset(spark, options), name, options.out)
        )


def _write_client_view(spark: SparkSession, options: Namespace) -> None:
    """Write the zone ranking with revenue at risk, alerts and unaccounted-for water."""
    _print_output_path(
        write_client_view(_load_dataset(spark, options), options.out, options.tariff)
    )


def _forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast each zone's billed volume for three periods and report forecast errors to date."""
    _print_output_path(
        write_forecast(_load_dataset(spark, options), options.out, options.cut_off)
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate consumption records and quarantine the invalid ones."""
    result = validate_consumption(_load_dataset(spark, options), options.out)
    result.quarantined.groupBy("reason").count().show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge one of the dataset's tables into a stored table of current records."""
    STORES[options.kind](spark, options.table).merge(
        _load_dataset(spark, options).read(options.kind)
    )


def _leads(spark: SparkSession, options: Namespace) -> None:
    """Load contact forms and status changes into the lead store."""
    dataset = _load_dataset(spark, options)
    store = LeadStore(spark, options.out)
    loaders = {
        "leads": store.start_from,
        "lead_forms": store.take_in,
        "status_changes": store.change_statuses,
    }
    available_tables = list(filter(dataset.locate, loaders))
    if not available_tables:
        raise FileNotFoundError(f"None of {', '.join(loaders)} is in {options.data}")
    for name in available_tables:
        loaders[name](dataset.read(name))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    job_kwargs = {
        "risk": {
            "models_path": options.models or f"{options.out}/models",
            "year": options.year,
        },
        "alerts": {"since": date(options.year, 1, 1)},
    }.get(options.kind, {})
    job = STREAMS[options.kind](
        _load_dataset(spark, options), options.out, **job_kwargs
    )
    input_streams = [
        read_file_stream(
            spark, name, f"{options.inbox}/{name}", options.files_per_batch
        )
        for name in job.FEEDS
    ]
    if options.every:
        job.writer(*input_streams).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        run_available_now(job.writer(*input_streams))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    query = discover_queries()[options.kind]
    _show_or_export(
        query(spark, options.data, **parse_query_parameters(query, options.set or [])),
        options,
    )


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current rows of a stored table."""
    _show_or_export(read_any_format(spark, options.table), options)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List a table's data folders that no longer contain current rows."""
    for folder in Table(spark, options.table).superseded():
        print(folder)


def _load_dataset(spark: SparkSession, options: Namespace) -> Dataset:
    path_overrides = dict(source.partition("=")[::2] for source in options.source or [])
    return Dataset(spark, options.data, path_overrides)


def _settings(options: Namespace) -> ScoringConfig:
    return ScoringConfig(
        **{field.name: getattr(options, field.name) for field in fields(ScoringConfig)}
    )


def _show_or_export(df: DataFrame, options: Namespace) -> None:
    if options.out:
        _print_output_path(export_csv(df, options.out))
    else:
        df.show(truncate=40)


def _print_output_path(output: CsvExport | Table) -> None:
    print("Wrote", output.path)
