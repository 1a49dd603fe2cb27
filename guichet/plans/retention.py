"""Redact inactive clients' personal data while keeping their tickets for aggregate counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import timestamp_literal
from guichet.operators.joins import Lookup
from guichet.operators.tickets import parse
from guichet.sinks.exports import ExportResult, Output, export_all, require_written
from guichet.sources.files import PARQUET, read_tickets
from guichet.sources.logs import MessageLog
from guichet.storage import require_apart, scratch_scope

PERSONAL_FIELDS = ("client_id", "demande")
RETAINED_LAYOUT = {
    "ticket_archive": Output("retained/ticket_archive", PARQUET),
    "ticket_store": Output("retained/ticket_store", PARQUET),
}


def apply_retention(
    log: MessageLog,
    archive_path: str,
    store_path: str,
    cutoff: datetime,
    output_base: str,
) -> dict[str, ExportResult]:
    """Copy the archive and the store, setting `PERSONAL_FIELDS` to null for inactive clients.

    A client is active if any of their tickets was created, stored or sent at or after `cutoff`.
    All rows and columns are kept, rows without a client are unchanged, and the inputs are not
    modified.
    """
    spark = log.spark
    cutoff_ts = timestamp_literal(cutoff)
    for destination in (
        output.below(output_base) for output in RETAINED_LAYOUT.values()
    ):
        log.require_apart(destination)
        require_apart(spark, archive_path, destination)
        require_apart(spark, store_path, destination)
    archive = read_tickets(spark, archive_path, [*PERSONAL_FIELDS, "created_at_ts"])
    store = read_tickets(spark, store_path, [*PERSONAL_FIELDS, "stored_at"])
    active_client_ids = (
        parse(log.snapshot().filter(F.col("msg_ts") >= cutoff_ts), ["client_id"])
        .select("client_id")
        .union(archive.filter(F.col("created_at_ts") >= cutoff_ts).select("client_id"))
        .union(store.filter(F.col("stored_at") >= cutoff_ts).select("client_id"))
    )
    with scratch_scope():
        active_clients = Lookup(
            active_client_ids.distinct().withColumn("_is_active", F.lit(True)),
            ["client_id"],
        )
        tables = dict(
            zip(
                RETAINED_LAYOUT,
                (
                    _redact_inactive_clients(archive, active_clients),
                    _redact_inactive_clients(store, active_clients),
                ),
            )
        )
        exports = export_all(tables, RETAINED_LAYOUT, output_base)
    require_written(exports.values())
    return exports


def _redact_inactive_clients(tickets: DataFrame, active_clients: Lookup) -> DataFrame:
    should_retain = F.isnull("client_id") | F.col("_is_active")
    redacted_columns = {
        name: F.when(should_retain, F.col(name)) for name in PERSONAL_FIELDS
    }
    return (
        active_clients.attach_to(tickets)
        .withColumns(redacted_columns)
        .select(*tickets.columns)
    )
