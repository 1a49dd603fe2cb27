"""Subcommand registration and shared CLI options."""

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from guichet.schemas import TICKET_GROUP, TICKET_TOPIC
from guichet.sources.database import Database
from guichet.sources.logs import EARLIEST, LATEST, FolderLog, KafkaLog, MessageLog
from guichet.streaming.job import StreamSettings

Options = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], None]

# Defaults used when neither a CLI argument nor an environment variable is set.
DEFAULT_BROKERS = "localhost:19093"
DEFAULT_OUTPUT_BASE = "/app/output"


class CommandRegistry:
    """A decorator that registers subcommands, using each handler's name and docstring."""

    def __init__(self) -> None:
        self._declared: dict[Handler, tuple[Options, ...]] = {}

    def __call__(self, *options: Options) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared[handler] = options
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._declared.items():
            name = handler.__name__.replace("_", "-")
            description = inspect.getdoc(handler)
            parser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            parser.set_defaults(run=handler)
            for add_option in options:
                add_option(parser)


def option(*flags: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def log_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("message log")
    backend_group = group.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--brokers",
        default=os.getenv("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_BROKERS),
        help=f"default: $KAFKA_BOOTSTRAP_SERVERS, or {DEFAULT_BROKERS}",
    )
    backend_group.add_argument(
        "--log", metavar="PATH", help="a log kept as Parquet, in place of a broker"
    )
    group.add_argument(
        "--topic", help="default: client_tickets, or events for plain text"
    )
    group.add_argument(
        "--partitions",
        type=int,
        help="the topic's partition count; default: ask the broker",
    )
    group.add_argument(
        "--max-message-bytes",
        type=int,
        help=f"the largest message to send; default for a broker: {KafkaLog.max_message_bytes}",
    )
    group.add_argument(
        "--kafka-option",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further option for Spark's Kafka connector",
    )


def open_log(
    spark: SparkSession, args: Namespace, default_topic: str = TICKET_TOPIC
) -> MessageLog:
    topic = args.topic or default_topic
    if args.log:
        return FolderLog(spark, args.log, topic, args.max_message_bytes)
    max_bytes = args.max_message_bytes or KafkaLog.max_message_bytes
    return KafkaLog(
        spark, args.brokers, topic, args.partitions, max_bytes, dict(args.kafka_option)
    )


def output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        default=os.getenv("OUTPUT_BASE", DEFAULT_OUTPUT_BASE),
        metavar="BASE",
        help=f"the folder that holds the outputs; default: $OUTPUT_BASE, or {DEFAULT_OUTPUT_BASE}",
    )


def database_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "database",
        "Set GUICHET_JDBC_URL, GUICHET_JDBC_USER and GUICHET_JDBC_PASSWORD, and if the JDBC class "
        "is not found from the address, GUICHET_JDBC_DRIVER.",
    )
    group.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many may be open at once",
    )
    group.add_argument(
        "--jdbc-option",
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further option for Spark's JDBC source",
    )


def open_database(spark: SparkSession, args: Namespace) -> Database:
    database = Database.from_environment(spark)
    return replace(
        database, connections=args.connections, options=dict(args.jdbc_option)
    )


def group_options(parser: ArgumentParser, usual_group: str = TICKET_GROUP) -> None:
    parser.add_argument("--group", default=usual_group, help="default: %(default)s")
    parser.add_argument(
        "--commits",
        required=True,
        metavar="PATH",
        help="the Parquet table of offset commits",
    )


def stream_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="a shared folder for the job's progress",
    )
    trigger_group = group.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up with the log, then stop"
    )
    trigger_group.add_argument(
        "--interval", help="the time between batches, such as '1 minute'"
    )
    group.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed by the first run",
    )


def start_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        default=LATEST,
        help="where the first run begins; by default only new messages count",
    )


def build_stream_settings(args: Namespace) -> StreamSettings:
    start = getattr(args, "start", LATEST)
    return StreamSettings(
        args.checkpoint, start, args.once, args.interval, args.state_partitions
    )
