"""Command-line interface for forecasting, loading orders, running queries and showing tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from panelcast.config import DEFAULT, ForecastConfig
from panelcast.jobs import csv_load
from panelcast.jobs.forecast_run import CandidateLearners, run_forecast
from panelcast.jobs.training_tables import write_training_tables
from panelcast.plans.catalog import get_named_queries
from panelcast.session import create_session
from panelcast.sources.order_csv import read_orders
from panelcast.storage import Store
from panelcast.streaming.orders import start_csv_ingest_stream

_MAX_DISPLAY_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _run_forecast_command(options: argparse.Namespace) -> None:
    """Compare three models on the orders, then write the reports and the winner's forecast."""
    store = Store(create_session(), options.output)
    config = _build_config(options)
    learners = replace(
        CandidateLearners.standard(config), fold_by_time=options.folds == "time"
    )
    run_forecast(_read_input_orders(options), store, config, learners)
    store.read("metrics").show(truncate=False)
    store.read("forecast_totals").orderBy("period_label", ascending=False).show(
        config.horizon
    )
    _print_tables(store)


def _run_training_tables_command(options: argparse.Namespace) -> None:
    """Write the train and test tables of features and target."""
    store = Store(create_session(), options.output)
    write_training_tables(_read_input_orders(options), store, _build_config(options))
    _print_tables(store)


def _run_load_command(options: argparse.Namespace) -> None:
    """Load new CSV files into an order table, and their bad records into a quarantine."""
    store = Store(create_session(), options.output)
    if options.watch:
        start_csv_ingest_stream(options.input, store, options.watch).awaitTermination()
    else:
        csv_load.load_folder(store, options.input)
        csv_load.summarize_by_file(store).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_query_command(options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = get_named_queries()[options.name]
    if options.store and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} does not take --store")
    query_kwargs = {"output_dir": options.store} if options.store else {}
    result = query(create_session(), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_list_command(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:29}{inspect.getdoc(query)}")


def _run_show_command(options: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or where all of a folder's tables are."""
    store = Store(create_session(), options.folder)
    if options.table:
        store.read(options.table).show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        _print_tables(store)


def _read_input_orders(options: argparse.Namespace) -> DataFrame:
    spark = create_session()
    if options.format == "loaded":
        return Store(spark, options.input).read(csv_load.ORDERS)
    if options.format == "parquet":
        return spark.read.parquet(options.input)
    return read_orders(spark, options.input)


def _build_config(options: argparse.Namespace) -> ForecastConfig:
    return ForecastConfig(
        keys=tuple(options.keys), cutoff=options.cutoff, horizon=options.horizon
    )


def _print_tables(store: Store) -> None:
    for table in store.tables:
        print(f"{table:20}{' '.join(store.folders(table))}")
    for folder in store.superseded():
        print(f"{'(superseded)':20}{folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Monthly revenue forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    forecast = add_command("forecast", _run_forecast_command)
    tables = add_command("training-tables", _run_training_tables_command)
    load = add_command("load", _run_load_command)
    for job in (forecast, tables, load):
        job.add_argument("input", help="folder of order CSV files")
        job.add_argument("output", help="folder for the stored tables")
    for job in (forecast, tables):
        job.add_argument(
            "--format",
            choices=("csv", "parquet", "loaded"),
            default="csv",
            help="what the input is: CSV files, a Parquet table or the output of the load command",
        )
        job.add_argument(
            "--keys", nargs="+", default=DEFAULT.keys, help="columns of a series"
        )
        job.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            default=DEFAULT.cutoff,
            help="first test month",
        )
    forecast.add_argument(
        "--horizon", type=int, default=DEFAULT.horizon, help="months ahead"
    )
    forecast.add_argument(
        "--folds",
        choices=("series", "time"),
        default="series",
        help="order of validation folds",
    )
    tables.set_defaults(horizon=DEFAULT.horizon)
    load.add_argument(
        "--watch", metavar="INTERVAL", help='keep polling, e.g. every "5 minutes"'
    )

    query = add_command("query", _run_query_command)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="folder that holds retail_orders.parquet and the others"
    )
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query.add_argument(
        "--store", help="folder in which the query keeps and resumes its tables"
    )
    add_command("list", _run_list_command)
    show = add_command("show", _run_show_command)
    show.add_argument("folder", help="output folder of a job")
    show.add_argument("table", nargs="?")
    return parser
