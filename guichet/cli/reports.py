"""Subcommands for queries and diagnostic reports."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from guichet.analytics.log_health import find_missing_offsets
from guichet.catalog import discover_queries
from guichet.cli.options import (
    CommandRegistry,
    group_options,
    log_options,
    open_log,
    option,
)
from guichet.sinks.console import preview
from guichet.sources.commits import ConsumerGroup

commands = CommandRegistry()

_save_option = option(
    "--save", metavar="PATH", help="write the whole result to this new Parquet folder"
)


@commands()
def queries(_spark: SparkSession, _args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


@commands(
    option(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'queries'",
    ),
    option("data", help="the folder of the recorded tables"),
    _save_option,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query (report, model or job trial run) on a dataset directory."""
    _save_or_preview(args.name, discover_queries()[args.name](spark, args.data), args)


@commands(
    log_options,
    group_options,
    option(
        "--strict",
        action="store_true",
        help="fail if the group's position has aged out",
    ),
    _save_option,
)
def check_loss(spark: SparkSession, args: Namespace) -> None:
    """List the offsets that are no longer available to a consumer group."""
    log = open_log(spark, args)
    positions = ConsumerGroup(spark, args.commits, args.group, log.topic).positions()
    _save_or_preview(
        "Missing offsets",
        find_missing_offsets(log.snapshot(), positions, args.strict),
        args,
    )


def _save_or_preview(title: str, result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        preview(title, result)
