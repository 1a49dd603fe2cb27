"""Subcommands for the streaming jobs that consume the topic."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from guichet.cli.options import (
    CommandRegistry,
    database_options,
    group_options,
    log_options,
    open_database,
    open_log,
    option,
    start_option,
    stream_options,
    build_stream_settings,
)
from guichet.cli.signals import run_until_signalled
from guichet.errors import SettingsError
from guichet.operators.tickets import decode
from guichet.schemas import TEXT_TOPIC, TICKET_TOPIC
from guichet.sinks.console import preview
from guichet.sources.commits import ConsumerGroup
from guichet.sources.files import read_tickets
from guichet.sources.logs import FolderLog
from guichet.streaming import alerts, catch_up, console, delivery, totals
from guichet.streaming.job import StreamJob

commands = CommandRegistry()

# Jobs whose only required setting is the output directory for their table.
TABLE_JOBS = {
    "archive": delivery.ArchiveFeed,
    "unique-tickets": delivery.Deduplicator,
    "type-counts": totals.TypeCounts,
    "client-states": totals.ClientStates,
    "hourly-team-counts": totals.HourlyTeamCounts,
    "urgent-share": totals.UrgentShare,
    "active-clients": totals.ActiveClients,
    "top-clients": totals.Leaderboard,
    "batch-audit": totals.BatchAudit,
    "silences": alerts.SilenceAlerts,
    "out-of-order": alerts.OutOfOrderAlerts,
    "bursts": alerts.BurstAlerts,
    "billing-follow-ups": alerts.BillingFollowUps,
}

_consumer_options = (log_options, stream_options, start_option)
_table = option(
    "table", choices=TABLE_JOBS, metavar="table", help="one of: %(choices)s"
)
_folder_option = option("folder", help="where the job keeps its output")


@commands(*_consumer_options)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Show new enriched tickets and the running counts by type."""
    _run_streaming_job(console.Monitor(), spark, args)


@commands(*_consumer_options)
def tail(spark: SparkSession, args: Namespace) -> None:
    """Show new messages as raw text."""
    _run_streaming_job(console.Tail(), spark, args)


@commands(
    *_consumer_options, database_options, option("--table", default=delivery.LIVE_TABLE)
)
def feed_database(spark: SparkSession, args: Namespace) -> None:
    """Append each ticket once to a database table, using three-team routing."""
    _run_streaming_job(
        delivery.DatabaseFeed(open_database(spark, args), args.table), spark, args
    )


@commands(
    _folder_option,
    log_options,
    stream_options,
    group_options,
    option("--text", action="store_true", help="deliver plain text instead of tickets"),
    option("--quiet", action="store_true", help="do not show what is delivered"),
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Deliver a consumer group's unread messages and commit its new offsets."""
    log = open_log(spark, args, TEXT_TOPIC if args.text else TICKET_TOPIC)
    group = ConsumerGroup(spark, args.commits, args.group, log.topic)
    decoder = decode if args.text else delivery.as_tickets
    job = delivery.GroupConsumer(group, args.folder, decoder, show=not args.quiet)
    run_until_signalled(job.start(log, build_stream_settings(args)))


@commands(
    option("set_aside", help="a folder for the messages without an identity"),
    log_options,
    stream_options,
    partial(group_options, usual_group=catch_up.STORE_GROUP),
    database_options,
    option("--table", default=catch_up.CONSUMED_TABLE),
)
def catch_up_store(spark: SparkSession, args: Namespace) -> None:
    """Load a consumer group's backlog into a database table, skipping existing records."""
    log = open_log(spark, args)
    group = ConsumerGroup(spark, args.commits, args.group, log.topic)
    job = catch_up.StoreCatchUp(
        group, open_database(spark, args), args.set_aside, args.table
    )
    _run_streaming_job(job, spark, args)


@commands(
    *_consumer_options,
    option(
        "--to",
        metavar="PATH",
        help="a log kept as Parquet; default: the source's broker",
    ),
)
def forward(spark: SparkSession, args: Namespace) -> None:
    """Copy each message to its team's topic, or to the dead-letter topic."""
    if args.log and not args.to:
        raise SettingsError(
            "Name the destination with --to when the source is a folder"
        )
    destination = FolderLog(spark, args.to) if args.to else open_log(spark, args)
    _run_streaming_job(delivery.TeamForwarder(destination), spark, args)


@commands(
    option("archive", help="a Parquet export of enriched tickets"),
    _folder_option,
    *_consumer_options,
)
def attach_history(spark: SparkSession, args: Namespace) -> None:
    """Enrich each new ticket with a summary of its client's archived tickets."""
    _run_streaming_job(
        delivery.HistoryLookup(read_tickets(spark, args.archive), args.folder),
        spark,
        args,
    )


@commands(_table, _folder_option, *_consumer_options)
def maintain(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of tickets, aggregates or alerts from the topic."""
    _run_streaming_job(TABLE_JOBS[args.table](spark, args.folder), spark, args)


@commands(_table, _folder_option)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a maintained table."""
    preview(args.table, TABLE_JOBS[args.table](spark, args.folder).read())


def _run_streaming_job(job: StreamJob, spark: SparkSession, args: Namespace) -> None:
    run_until_signalled(job.start(open_log(spark, args), build_stream_settings(args)))
