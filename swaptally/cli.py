"""Command-line interface. Writes results to stdout as JSON lines and progress to stderr."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from swaptally.dataset import Dataset
from swaptally.functions.anchors import MAINNET_ANCHORS, Anchors
from swaptally.functions.json_text import response_body
from swaptally.jobs import all_jobs
from swaptally.models.endpoints import ENDPOINTS, Endpoints
from swaptally.plans.build import preview
from swaptally.plans.load import CSV_LOAD_TABLE, load_build_test
from swaptally.plans.rollback import roll_back_batch
from swaptally.plans.serve import publish_marts, published_endpoints
from swaptally.plans.warehouse import Warehouse
from swaptally.quality.model_tests import run_model_tests
from swaptally.session import build_session
from swaptally.sources import csv_files, schemas
from swaptally.sources.folders import Folder, VersionLog
from swaptally.sources.scratch import intermediates
from swaptally.sources.tables import Table, publish
from swaptally.streaming.feeds import watch_folder
from swaptally.streaming.live import maintain_warehouse
from swaptally.streaming.runner import await_all

logger = logging.getLogger(__name__)

_JOB_OPTIONS = ("as_of", "batch_id", "check_times", "max_age", "test_from")


class UsageError(Exception):
    """Raised when the arguments are well-formed but incompatible."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with intermediates():
            return args.command(args) or 0
    except UsageError as error:
        parser.error(str(error))
    except (AnalysisException, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {str(error).strip()}\n")


def list_jobs(args: Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in all_jobs().items():
        print(f"{name:<28} {_docstring_summary(job)}")


def run_job(args: Namespace) -> None:
    """Run a job, store its result under <output>/results and show the first rows."""
    job = all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := options.keys() - job_params:
        raise UsageError(
            f"{args.job} does not take {', '.join(sorted(unsupported_options))}"
        )
    if "output_dir" in job_params:
        options["output_dir"] = args.output
    spark = build_session()
    if Dataset(spark, args.data).has("anchors"):
        _save_anchors(spark, args, _resolve_anchors(spark, args))
    result = job(spark, args.data, **options)
    if args.job == "load_build_test":
        _record_history_source(spark, args, CSV_LOAD_TABLE)
    elif args.job == "build_all_models" or not _history_log(spark, args).count():
        _record_history_source(spark, args, Folder(spark, args.data).qualified_path())
    _show(publish(result, f"{args.output}/results/{args.job}"), args.rows)


def load_csv(args: Namespace) -> int:
    """Load CSV files of swaps, build the models and test them. Exits with 1 if a test fails."""
    spark = build_session()
    lines = csv_files.read_lines(spark, args.csv)
    anchors = _load_input_anchors(spark, args) or _resolve_anchors(spark, args)
    summary = load_build_test(lines, anchors, args.output)
    _save_anchors(spark, args, anchors)
    _record_history_source(spark, args, CSV_LOAD_TABLE)
    _show(summary.orderBy("model"), args.rows)
    if summary.where("row_count > 0").isEmpty():
        logger.warning("No swap was staged. Check the rejected lines, and --anchors.")
    return 0 if summary.where("failed_tests > 0").isEmpty() else 1


def look_up(args: Namespace) -> int:
    """Serve one endpoint request from the stored models. Exits with 1 if the key is not found."""
    endpoint = ENDPOINTS[args.endpoint]
    _, *key_names = inspect.signature(endpoint).parameters
    if len(key_names) != len(args.keys):
        raise UsageError(f"{args.endpoint} takes: {' '.join(key_names)}")
    if args.published:
        spark = build_session()
        endpoints = published_endpoints(
            spark, args.output, _resolve_anchors(spark, args)
        )
    else:
        endpoints = Endpoints(_open_populated_warehouse(args).models())
    try:
        response = endpoint(endpoints, *args.keys)
    except ValueError as error:
        raise UsageError(error) from error
    bodies = response.select(response_body(response.schema)).collect()
    for (body,) in bodies:
        print(body)
    return 0 if bodies else 1


def run_sql(args: Namespace) -> None:
    """Run a Spark SQL query with the seven models registered as views."""
    _open_populated_warehouse(args).models().register_views()
    _show(build_session().sql(args.query), args.rows)


def watch(args: Namespace) -> None:
    """Stream Parquet files of swaps from a directory into the trade store and all models."""
    warehouse = _open_warehouse(args)
    _save_anchors(warehouse.spark, args, warehouse.anchors)
    trades = watch_folder(warehouse.spark, args.feed, schemas.TRADES)
    await_all([maintain_warehouse(trades, warehouse, args.interval)])


def rebuild(args: Namespace) -> None:
    """Rebuild all models from the historical trades and those since ingested by `watch`."""
    warehouse = _open_populated_warehouse(args)
    warehouse.rebuild()
    warehouse.store_pairs()
    _show(warehouse.models().sizes(), args.rows)


def check_models(args: Namespace) -> int:
    """Run the declared tests on the current models. Exits with 1 if a test fails."""
    results = (
        run_model_tests(_open_populated_warehouse(args).models())
        .drop("row_count")
        .collect()
    )
    for result in results:
        print(json.dumps(result.asDict()))
    return 0 if all(result.passed for result in results) else 1


def release(args: Namespace) -> None:
    """Publish the five endpoint marts from the current models, replacing them as a set."""
    publish_marts(_open_populated_warehouse(args).models(), args.output)


def withdraw(args: Namespace) -> None:
    """Roll back an insert batch from the trade store and state tables, and show restated rows."""
    try:
        restated = roll_back_batch(_open_populated_warehouse(args), args.batch_id)
    except ValueError as error:
        raise UsageError(error) from error
    _show(restated, args.rows)


def _load_input_anchors(spark: SparkSession, args: Namespace) -> Anchors | None:
    if args.anchors:
        return Anchors.from_table(
            spark.read.schema(schemas.ANCHORS).parquet(args.anchors)
        )
    return Dataset(spark, args.data).anchors if args.data else None


def _resolve_anchors(spark: SparkSession, args: Namespace) -> Anchors:
    """Return the anchors saved with the output, falling back to the input's, then mainnet's.

    Reading stored state with different anchors would silently produce wrong prices.
    """
    input_anchors = _load_input_anchors(spark, args)
    anchors_table = _anchors_table(spark, args)
    if not anchors_table.exists():
        return input_anchors or MAINNET_ANCHORS
    saved_anchors = Anchors.from_table(anchors_table.read())
    if input_anchors and input_anchors != saved_anchors:
        raise UsageError(f"{args.output} was built with other anchors")
    return saved_anchors


def _save_anchors(spark: SparkSession, args: Namespace, anchors: Anchors) -> None:
    _anchors_table(spark, args).replace(anchors.to_table(spark))


def _anchors_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, f"{args.output}/anchors", "json")


def _history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Return historical trades from `--data`, falling back to the last build's source, if any."""
    history_log = _history_log(spark, args)
    source = args.data or (
        history_log.read(history_log.count() - 1) if history_log.count() else None
    )
    if source == CSV_LOAD_TABLE:
        return csv_files.loaded_trades(
            Table(spark, f"{args.output}/{CSV_LOAD_TABLE}").read()
        )
    return Dataset(spark, source).trades if source else None


def _record_history_source(spark: SparkSession, args: Namespace, source: str) -> None:
    history_log = _history_log(spark, args)
    history_log.add(history_log.count(), source)


def _history_log(spark: SparkSession, args: Namespace) -> VersionLog:
    return VersionLog(spark, f"{args.output}/_history")


def _open_warehouse(args: Namespace) -> Warehouse:
    spark = build_session()
    return Warehouse(
        spark, args.output, _resolve_anchors(spark, args), _history(spark, args)
    )


def _open_populated_warehouse(args: Namespace) -> Warehouse:
    warehouse = _open_warehouse(args)
    if _history(warehouse.spark, args) is None and not warehouse.store.table.exists():
        raise UsageError(f"{args.output} holds no trades; load some or give --data")
    return warehouse


def _show(df: DataFrame, num_rows: int) -> None:
    for line in preview(df, num_rows):
        print(line)


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="swaptally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_docstring_summary(list_jobs)).set_defaults(
        command=list_jobs
    )

    def add_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        subparser.set_defaults(command=handler, anchors=None, data=None)
        return subparser

    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="when retention is measured"
    )
    run_parser.add_argument("--batch-id", type=int, help="the insert batch to withdraw")
    run_parser.add_argument(
        "--check-times",
        type=datetime.fromisoformat,
        nargs="+",
        help="when freshness is measured",
    )
    run_parser.add_argument(
        "--max-age", type=_parse_hours, help="hours after which a model is stale"
    )
    run_parser.add_argument(
        "--test-from", type=datetime.fromisoformat, help="first held-out launch time"
    )

    load_parser = add_command("load-csv", load_csv)
    load_parser.add_argument("csv", help="a CSV file or a folder of them")

    lookup_parser = add_command("lookup", look_up)
    lookup_parser.add_argument("endpoint", choices=ENDPOINTS)
    lookup_parser.add_argument("keys", nargs="+")
    lookup_parser.add_argument(
        "--published", action="store_true", help="answer from the published marts"
    )

    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("query")

    watch_parser = add_command("watch", watch)
    watch_parser.add_argument("feed", help="folder in which the files arrive")
    watch_parser.add_argument(
        "--interval", help="such as '10 seconds'; without it, stop once caught up"
    )

    rebuild_parser = add_command("rebuild", rebuild)
    test_parser = add_command("test", check_models)
    publish_parser = add_command("publish", release)

    withdraw_parser = add_command("withdraw", withdraw)
    withdraw_parser.add_argument("batch_id", type=int)

    model_parsers = (
        lookup_parser,
        sql_parser,
        watch_parser,
        rebuild_parser,
        test_parser,
        publish_parser,
        withdraw_parser,
    )
    for command_parser in (
        run_parser,
        load_parser,
        sql_parser,
        rebuild_parser,
        withdraw_parser,
    ):
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    for command_parser in model_parsers:
        command_parser.add_argument(
            "--data", help="folder of the input tables, if not the last build's"
        )
    for command_parser in (load_parser, *model_parsers):
        command_parser.add_argument(
            "--anchors", help="table of anchors, if not the live chain's"
        )
    return parser
