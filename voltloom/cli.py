"""The command line: update a warehouse, run a query, run SQL or ask a question."""

import argparse
import inspect
import signal
import threading
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import READING_INTERVAL, WINDOW_DURATION
from voltloom.operators.rules import RuleViolation
from voltloom.plans import live_jobs, publishing
from voltloom.plans.definitions import open_tables
from voltloom.plans.medallion import Medallion, inventory
from voltloom.queries.index import QUERIES
from voltloom.questions.answers import answer_questions
from voltloom.session import build_session
from voltloom.sources import catalog
from voltloom.sources.landing import Landing
from voltloom.sources.schema_checks import SchemaMismatch
from voltloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with the error message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (RuleViolation, SchemaMismatch, catalog.UnknownTable) as exc:
        raise SystemExit(f"voltloom: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    update_parser = subparsers.add_parser(
        "update", help="take landed data through to the gold tables"
    )
    update_parser.set_defaults(command=_run_update)
    update_parser.add_argument(
        "--landing", required=True, help="the folder of the five inputs"
    )
    update_parser.add_argument("--storage", required=True, help="the warehouse folder")
    update_parser.add_argument(
        "--set-aside", action="store_true", help="quarantine rows without keys"
    )
    update_parser.add_argument(
        "--continuous", action="store_true", help="run until interrupted"
    )
    update_parser.add_argument(
        "--every",
        type=_parse_seconds,
        default=READING_INTERVAL,
        help="seconds between batches",
    )
    update_parser.add_argument(
        "--refresh-every",
        type=_parse_seconds,
        default=WINDOW_DURATION,
        help="seconds between gold refreshes",
    )
    update_parser.add_argument(
        "--live",
        nargs="+",
        default=[],
        choices=live_jobs.JOBS_BY_NAME,
        help="live tables to keep too",
    )
    update_parser.add_argument(
        "--publish", action="store_true", help="name the tables in the catalog"
    )

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_list_queries
    )

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, help="a warehouse or a landing folder"
    )
    io_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    io_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[io_parser], help="run a query from the list"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--storage", help="where the query keeps its tables")
    query_parser.add_argument("--area", help="the area's name, for area_period_cost")
    query_parser.add_argument(
        "--table", help="the table's name, for queries that work on any table"
    )
    query_parser.add_argument(
        "--arrived-after",
        type=_instant,
        help="the last ingestion_time seen, for stream_table_scan",
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[io_parser], help="run SQL on the thirteen tables"
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("statement")

    ask_parser = subparsers.add_parser(
        "ask", parents=[io_parser], help="answer questions in plain English"
    )
    ask_parser.set_defaults(command=_run_ask)
    ask_parser.add_argument("questions", nargs="+")
    return parser


def _parse_seconds(text: str) -> timedelta:
    if float(text) <= 0:
        raise argparse.ArgumentTypeError("must be more than 0 seconds")
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _run_update(args: argparse.Namespace) -> None:
    spark = build_session()
    pipeline = Medallion(
        Landing(spark, args.landing), Warehouse(spark, args.storage), args.set_aside
    )
    selected_live_jobs = [
        live_jobs.JOBS_BY_NAME[name] for name in dict.fromkeys(args.live)
    ]
    if args.publish:
        publishing.publish(pipeline.warehouse)
    if args.continuous:
        pipeline.run_continuously(
            _install_shutdown_handler(),
            args.every,
            args.refresh_every,
            live=selected_live_jobs,
        )
    else:
        pipeline.update()
        for live_job in selected_live_jobs:
            live_job.caught_up(pipeline.warehouse, pipeline.warehouse)
    inventory(pipeline.warehouse).show(truncate=False)


def _install_shutdown_handler() -> threading.Event:
    """Return an event set on SIGINT or SIGTERM. Repeating the signal terminates the process."""
    shutdown_event = threading.Event()

    def on_signal(signum: int, _frame: object) -> None:
        signal.signal(signum, signal.SIG_DFL)
        shutdown_event.set()

    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, on_signal)
    return shutdown_event


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    cli_options = {
        "storage_dir": args.storage,
        "area": args.area,
        "table": args.table,
        "arrived_after": args.arrived_after,
    }
    query_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"voltloom: {args.name} takes no {' or '.join(sorted(unsupported))}"
        )
    _output_result(query(build_session(), args.data, **query_kwargs), args)


def _run_sql(args: argparse.Namespace) -> None:
    spark = build_session()
    tables = open_tables(spark, args.data)
    for table in catalog.MEDALLION:
        tables.read(table).createOrReplaceTempView(table.name)
    _output_result(spark.sql(args.statement), args)


def _run_ask(args: argparse.Namespace) -> None:
    spark = build_session()
    questions = spark.range(1).select(
        F.explode(F.lit(args.questions)).alias("question")
    )
    answers = answer_questions(questions, open_tables(spark, args.data).read)
    sorted_answers = answers.orderBy("question", "rank_no", "subject")
    _output_result(
        answers if args.output else sorted_answers.select("question", "answer"), args
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
