"""Subcommands that publish messages to a log."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from guichet.cli.options import (
    CommandRegistry,
    log_options,
    open_log,
    option,
    output_option,
)
from guichet.cli.signals import run_until_signalled
from guichet.plans import publishing
from guichet.schemas import TEXT_TOPIC
from guichet.sinks.console import preview
from guichet.sources import generators
from guichet.sources.files import read_tickets
from guichet.storage import Workspace
from guichet.streaming.job import RunningJob, StreamSettings

commands = CommandRegistry()

_producer_options = (log_options, output_option)


def _rate_options(parser: ArgumentParser) -> None:
    rate_group = parser.add_mutually_exclusive_group()
    rate_group.add_argument(
        "--count", type=int, help="send this many at once, then stop"
    )
    rate_group.add_argument(
        "--per-second", type=int, default=1, help="send until stopped; default: 1"
    )


@commands(
    option("tickets", help="a Parquet table with the six ticket fields"),
    *_producer_options,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish pending tickets as JSON messages."""
    tickets = read_tickets(spark, args.tickets)
    _report_publish_result(
        publishing.publish_tickets(tickets, open_log(spark, args)), args
    )


@commands(option("lines", help="a text file, or a folder of them"), *_producer_options)
def publish_text(spark: SparkSession, args: Namespace) -> None:
    """Publish each line as a plain-text message."""
    lines = spark.read.text(args.lines).toDF("value_text")
    _report_publish_result(
        publishing.publish_texts(lines, open_log(spark, args, TEXT_TOPIC)), args
    )


@commands(
    _rate_options,
    *_producer_options,
    option("--vocabulary", choices=generators.VOCABULARIES, default="basic"),
    option("--seed", type=int, default=0),
)
def generate_tickets(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic tickets for demos and load tests."""
    log = open_log(spark, args)
    vocabulary = generators.VOCABULARIES[args.vocabulary]

    def send(ticks: DataFrame) -> None:
        tickets = generators.synthetic_tickets(ticks, vocabulary, args.seed)
        _report_publish_result(publishing.publish_tickets(tickets, log), args)

    _run_rate_stream(send, spark, args)


@commands(_rate_options, *_producer_options)
def generate_events(spark: SparkSession, args: Namespace) -> None:
    """Publish numbered plain-text heartbeats."""
    log = open_log(spark, args, TEXT_TOPIC)

    def send(ticks: DataFrame) -> None:
        _report_publish_result(
            publishing.publish_texts(generators.generate_heartbeat_events(ticks), log),
            args,
        )

    _run_rate_stream(send, spark, args)


def _run_rate_stream(
    send: Callable[[DataFrame], None], spark: SparkSession, args: Namespace
) -> None:
    """Call `send` on a single batch of ticks, or on each micro-batch of a rate stream.

    The counter restarts on every run, so the stream's checkpoint is not retained.
    """
    if args.count is not None:
        send(generators.generate_ticks(spark, args.count))
        return
    ticks = generators.stream_ticks(spark, args.per_second)
    with Workspace(spark) as workspace:
        writer = ticks.writeStream.foreachBatch(lambda batch, _batch_id: send(batch))
        run_until_signalled(
            RunningJob([StreamSettings(workspace.path).launch("ticks", writer)])
        )


def _report_publish_result(result: publishing.PublishResult, args: Namespace) -> None:
    print(result)
    if result.nb_unsent:
        unsent_path = result.save_unsent(args.output)
        preview(f"Not sent; saved in {unsent_path}", result.unsent, full_width=False)
    result.require_complete()
