"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaymart.catalog import REPORTS, STANDARD_REPORTS
from quaymart.jobs.delivery import (
    export_warehouse,
    export_with_constraints,
    import_warehouse,
    start_stream_export,
)
from quaymart.jobs.exchange import replay_sheet
from quaymart.jobs.marts import MonthlyTrendMart, publish_marts
from quaymart.jobs.repairs import merge_members, read_corrections
from quaymart.loading.batch import READERS, LoadMode, run_batch_load
from quaymart.loading.compaction import compact
from quaymart.loading.corrections import apply_corrections
from quaymart.loading.warehouse import Warehouse
from quaymart.plans.identity import vessel_identity_clusters
from quaymart.session import build_session
from quaymart.sources.database import URL_VARIABLE, Database
from quaymart.sources.messages import FolderTopic, KafkaTopic, Topic
from quaymart.sources.sheet import read_sheet
from quaymart.sources.star import Star
from quaymart.storage.folders import Folder
from quaymart.streaming.feed import Feed
from quaymart.streaming.filters import (
    start_payload_deduplication,
    start_slow_operation_monitor,
)
from quaymart.streaming.live import LIVE_TABLES
from quaymart.streaming.load import start_stream_load

FULL_RELOAD_ENV_VAR = "QUAYMART_FULL_RELOAD"

_LOCATION_HELP = {
    "source": "the file or folder to read",
    "warehouse": "the warehouse's folder",
    "topic": "a folder of Parquet messages, or with --brokers the name of a Kafka topic",
    "output": "the folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the subcommand, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaymart").setLevel(logging.INFO)
    options.run(spark or build_session(f"quaymart {options.command}"), options)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load a sheet, flat files or workbooks. By default, skip the load if the warehouse already contains facts."""
    mode = options.mode or LoadMode.from_switch(os.environ.get(FULL_RELOAD_ENV_VAR))
    run_batch_load(spark, options.source, options.warehouse, mode, options.format)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream messages into the warehouse, loading each offset exactly once."""
    load_args = (spark, _build_feed(options), options.warehouse, options.progress)
    _await_queries(
        [
            (
                start_stream_export(*load_args, _database_from_env())
                if options.export
                else start_stream_load(*load_args)
            )
        ]
    )


def _run_correct(spark: SparkSession, options: Namespace) -> None:
    """Load corrections for rejected rows and messages from a directory."""
    warehouse = Warehouse.open(spark, options.warehouse)
    _write_or_show(
        apply_corrections(warehouse, *read_corrections(spark, options.source)), options
    )


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge port name variants, and vessel IDs that the source sheet resolves to the same vessel. Stop all loads first."""
    members_df = merge_members(
        spark, options.warehouse, vessel_identity_clusters(spark, options.source)
    )
    _write_or_show(members_df.filter("member_key != main_key"), options)


def _run_live(spark: SparkSession, options: Namespace) -> None:
    """Run the streaming queries that update the real-time dashboard tables."""
    _await_queries(
        [
            LIVE_TABLES[name].start(_build_feed(options), Folder(spark, options.output))
            for name in options.tables
        ]
    )


def _run_board(spark: SparkSession, options: Namespace) -> None:
    """Show a real-time dashboard table. Can be used while its stream is running."""
    _write_or_show(
        LIVE_TABLES[options.table].read(Folder(spark, options.source)), options
    )


def _run_drop_resends(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate messages by payload into a directory that other streams can read as a topic."""
    _await_queries(
        [
            start_payload_deduplication(
                _build_feed(options), Folder(spark, options.output)
            )
        ]
    )


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Flag live operations that take more than twice their port's average."""
    history = Star(spark, options.warehouse)
    _await_queries(
        [
            start_slow_operation_monitor(
                _build_feed(options), history, Folder(spark, options.output)
            )
        ]
    )


def _run_replay(spark: SparkSession, options: Namespace) -> None:
    """Publish the rows of a Parquet sheet to a topic as messages."""
    replay_sheet(read_sheet(spark, options.source), _build_topic(options))


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Materialize the 24 standard reports as dashboard tables."""
    publish_marts(spark, options.warehouse, options.output).show(
        len(STANDARD_REPORTS), truncate=False
    )


def _run_trend(spark: SparkSession, options: Namespace) -> None:
    """Publish the monthly trend mart. With --after, refresh only the months affected by the given loads."""
    star = Star(spark, options.warehouse)
    mart = MonthlyTrendMart(Folder(spark, options.output))
    revision = (
        mart.refresh_after(star, options.after) if options.after else mart.publish(star)
    )
    mart.read().filter(f"revision = {revision}").orderBy(
        "year", "month", ascending=False
    ).show()


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Insert new warehouse rows into the database configured in the environment."""
    star = Star(spark, options.warehouse)
    if options.withhold_to:
        withheld_by_table = export_with_constraints(
            star, _database_from_env(), Folder(spark, options.withhold_to)
        )
        print(
            {
                f"withheld_{table.name}": df.count()
                for table, df in withheld_by_table.items()
            }
        )
    else:
        print(export_warehouse(star, _database_from_env()))


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Initialize a warehouse from the star schema in the database configured in the environment."""
    import_warehouse(spark, _database_from_env(), options.warehouse)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a warehouse or plain tables into a warehouse with fewer, larger files. Stop all loads first."""
    compact(Star(spark, options.source), options.warehouse)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run one report, audit or model on a warehouse or a directory of raw tables."""
    _write_or_show(REPORTS[options.name](spark, options.source), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over the nine warehouse tables."""
    Star(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _database_from_env() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"set {URL_VARIABLE} to the database's JDBC URL")
    return database


def _build_topic(options: Namespace, batch_size: int | None = None) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic, batch_size)
    return FolderTopic(options.topic, batch_size)


def _build_feed(options: Namespace) -> Feed:
    return Feed(
        _build_topic(options, options.batch_size), options.start, options.interval
    )


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the user interrupts, stop the rest."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "quaymart", description="A warehouse of container terminal operations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *locations: str,
        parent: ArgumentParser | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[parent] if parent else [],
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(location, help=_LOCATION_HELP[location])
        return subparser

    kafka_parser = ArgumentParser(add_help=False)
    kafka_parser.add_argument("--brokers", help="Kafka's bootstrap servers")
    feed_parser = ArgumentParser(add_help=False, parents=[kafka_parser])
    feed_parser.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="where a first run begins",
    )
    feed_parser.add_argument(
        "--interval",
        help="such as '10 seconds'; without it, work off the backlog and stop",
    )
    feed_parser.add_argument(
        "--batch-size",
        type=int,
        help="the most Kafka messages, or files, in one micro-batch",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    load_parser = add_command("load", _run_load, "source", "warehouse")
    load_parser.add_argument("--format", choices=READERS, default="parquet")
    mode_group = load_parser.add_mutually_exclusive_group()
    for flag, mode in (
        ("--append", LoadMode.APPEND),
        ("--full-reload", LoadMode.FULL_RELOAD),
    ):
        mode_group.add_argument(
            flag,
            dest="mode",
            action="store_const",
            const=mode,
            help=f"if it holds facts, {mode.value}",
        )
    stream_parser = add_command(
        "stream", _run_stream, "topic", "warehouse", parent=feed_parser
    )
    stream_parser.add_argument(
        "--progress",
        required=True,
        help="the lasting folder from which a restart goes on",
    )
    stream_parser.add_argument(
        "--export",
        action="store_true",
        help="also deliver every micro-batch to the database",
    )
    add_command("correct", _run_correct, "source", "warehouse", parent=output_parser)
    add_command("merge", _run_merge, "source", "warehouse", parent=output_parser)
    live_parser = add_command("live", _run_live, "topic", "output", parent=feed_parser)
    live_parser.add_argument(
        "--tables", nargs="+", choices=LIVE_TABLES, default=list(LIVE_TABLES)
    )
    add_command("board", _run_board, "source", parent=output_parser).add_argument(
        "table", choices=LIVE_TABLES
    )
    add_command(
        "drop-resends", _run_drop_resends, "topic", "output", parent=feed_parser
    )
    add_command("watch", _run_watch, "topic", "warehouse", "output", parent=feed_parser)
    add_command("replay", _run_replay, "source", "topic", parent=kafka_parser)
    add_command("publish", _run_publish, "warehouse", "output")
    trend_parser = add_command("trend", _run_trend, "warehouse", "output")
    trend_parser.add_argument(
        "--after", nargs="+", metavar="LOAD_ID", help="the ids that the loads logged"
    )
    export_parser = add_command("export", _run_export, "warehouse")
    export_parser.add_argument(
        "--withhold-to",
        help="enforce unique and foreign keys, and keep the rows that break them here",
    )
    add_command("import", _run_import, "warehouse")
    add_command("compact", _run_compact, "source", "warehouse")
    report_parser = add_command("report", _run_report, "source", parent=output_parser)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=f"one of {', '.join(REPORTS)}"
    )
    add_command("sql", _run_sql, "warehouse", parent=output_parser).add_argument(
        "statement"
    )
    return parser
