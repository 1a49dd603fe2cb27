"""Subcommands for batch jobs."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from guichet.cli.options import (
    CommandRegistry,
    database_options,
    key_value,
    log_options,
    open_database,
    open_log,
    option,
    output_option,
)
from guichet.functions.routing import FOUR_TEAMS, Routing
from guichet.operators import repairs
from guichet.operators.counts import count_by, count_by_day
from guichet.operators.tickets import VALID
from guichet.plans import backfills, compaction, database, merges, reanalysis
from guichet.plans.chain import run_pipeline
from guichet.plans.export import run_export
from guichet.plans.refresh import DailyCounts
from guichet.plans.retention import apply_retention
from guichet.plans.validation import ValidationResult, run_validation
from guichet.sinks.archive import DailyArchive
from guichet.sinks.console import preview, show_counts
from guichet.sinks.exports import require_written
from guichet.sources.files import read_tickets

commands = CommandRegistry()

_export_option = option(
    "export", help="a Parquet export of enriched tickets, one file or a folder"
)
_tickets_option = option("tickets", help="a Parquet table with the six ticket fields")


@commands(log_options, output_option)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a snapshot of the topic as enriched tickets and five count reports."""
    require_written(run_export(open_log(spark, args), args.output).values())


@commands(
    _export_option,
    output_option,
    option(
        "--strict", action="store_true", help="fail on a created_at that cannot be read"
    ),
)
def reanalyse(spark: SparkSession, args: Namespace) -> None:
    """Recompute the five count reports from an existing export and write them in sorted order."""
    reports = reanalysis.run_reanalysis(spark, args.export, args.output, args.strict)
    require_written(reports.values())


@commands(_export_option, output_option)
def to_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert an export to tickets_enriched.csv without losing anything."""
    converted = reanalysis.convert_to_csv(spark, args.export, args.output)
    require_written([converted])
    print(converted)


@commands(_tickets_option, log_options, output_option)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Publish tickets, export the topic, re-analyse it, and fail if the reports do not match."""
    tickets = read_tickets(spark, args.tickets)
    preview(
        "The reports agree", run_pipeline(tickets, open_log(spark, args), args.output)
    )


@commands(log_options, database_options)
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the database tables of enriched tickets and counts by type."""
    database.load_database(open_log(spark, args), open_database(spark, args))


@commands(
    _tickets_option, database_options, option("--table", default=database.STORE_TABLE)
)
def append(spark: SparkSession, args: Namespace) -> None:
    """Append raw tickets to a database table."""
    tickets = read_tickets(spark, args.tickets)
    row_count = database.append_tickets(tickets, open_database(spark, args), args.table)
    print(f"{row_count} rows added to {args.table}")


@commands(log_options, output_option)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split the topic into valid tickets and quarantined records with rejection reasons."""
    outputs = run_validation(open_log(spark, args), args.output)
    show_counts("Quarantined", count_by(outputs.quarantine, "verdict"))


@commands(
    option("destination", help="a new folder for the recovered tickets"), output_option
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined records and write the recovered tickets for republishing."""
    repaired = repairs.repair(ValidationResult.read(spark, args.output).quarantine)
    repaired.filter(repaired.new_verdict == VALID).write.parquet(args.destination)
    show_counts("Repairs", count_by(repaired, "verdict", "new_verdict"))


@commands(
    option("store", help="a Parquet dump of the ticket table"),
    log_options,
    output_option,
)
def merge_store(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's tickets into a copy of the ticket table."""
    outputs = merges.merge_into_store(open_log(spark, args), args.store, args.output)
    show_counts("Merged", count_by(outputs["merged"].read(), "merge_action"))


@commands(
    option("archive", help="its folder, divided by day"), log_options, output_option
)
def merge_archive(spark: SparkSession, args: Namespace) -> None:
    """Insert tickets missing from the archive into their daily partitions."""
    archive = DailyArchive(spark, args.archive)
    new_tickets = merges.merge_into_archive(open_log(spark, args), archive, args.output)
    show_counts("Added", count_by_day(new_tickets))


@commands(
    option("archive", help="its folder, divided by day"),
    option("destination", help="a new folder for the compacted archive"),
    option(
        "--max-rows", type=int, default=compaction.MAX_FILE_ROWS, help="in one file"
    ),
)
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive, compacting each daily partition into as few files as possible."""
    archive = DailyArchive(spark, args.archive)
    compacted = compaction.compact_archive(archive, args.destination, args.max_rows)
    print(
        "Already compact"
        if compacted == archive
        else f"Compacted into {compacted.path}"
    )


@commands(
    option("archive", help="a Parquet export or archive of enriched tickets"),
    option("store", help="a Parquet dump of the ticket table"),
    option(
        "cutoff",
        type=datetime.fromisoformat,
        help="an ISO date or time, UTC without a zone",
    ),
    log_options,
    output_option,
)
def erase_inactive(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive and store, redacting IDs and text of clients inactive since the cutoff."""
    log = open_log(spark, args)
    outputs = apply_retention(log, args.archive, args.store, args.cutoff, args.output)
    print(*outputs.values(), sep="\n")


@commands(output_option, log_options)
def history(spark: SparkSession, args: Namespace) -> None:
    """Write each ticket's type and priority history with validity intervals (SCD Type 2)."""
    preview("History", merges.write_history(open_log(spark, args), args.output))


@commands(option("table", help="the folder of the count table"), log_options)
def refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily counts with the messages since the last run."""
    counts = DailyCounts(spark, args.table)
    changed = counts.refresh(open_log(spark, args))
    print(f"Counted up to offsets {counts.offsets()}" if changed else "No new messages")


@commands(
    option(
        "start",
        type=datetime.fromisoformat,
        help="an ISO date or time, UTC without a zone",
    ),
    option("end", type=datetime.fromisoformat),
    output_option,
    log_options,
)
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Replay the offsets between two send times and write the enriched tickets."""
    log = open_log(spark, args)
    log.require_apart(backfills.REPROCESSED.below(args.output))
    replay = backfills.replay_time_range(log, args.start, args.end)
    preview("Reprocessed", backfills.REPROCESSED.replace(replay.tickets, args.output))


@commands(
    _export_option,
    output_option,
    option(
        "--route",
        type=key_value,
        action="append",
        metavar="TYPE=TEAM",
        help="one routing rule; without any, the four-team rules apply",
    ),
    option("--catch-all", default=FOUR_TEAMS.catch_all, metavar="TEAM"),
)
def reroute(spark: SparkSession, args: Namespace) -> None:
    """Apply new routing rules to a copy of an export and show counts of reassigned tickets."""
    routing = Routing(dict(args.route or FOUR_TEAMS.by_type), args.catch_all)
    show_counts(
        "Moves", backfills.reroute_export(spark, args.export, args.output, routing)
    )
