"""Idempotent jobs that merge the topic into longer-lived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.operators.tickets import enrich, parse
from guichet.operators.versions import (
    change_history,
    has_identity,
    latest_versions,
    merge_versions,
)
from guichet.schemas import TICKET_KEY, SEND_ORDER, TICKET_FIELDS
from guichet.sinks.archive import DailyArchive
from guichet.sinks.exports import ExportResult, Output, export_all, require_written
from guichet.sources.files import PARQUET, read_tickets
from guichet.sources.logs import MessageLog
from guichet.storage import Workspace, materialize, require_apart

STORE_MERGE_LAYOUT = {
    "merged": Output("store_merge/tickets", PARQUET),
    "set_aside": Output("store_merge/without_identity", PARQUET),
}
ARCHIVE_REJECTS = Output("archive_merge/without_identity", PARQUET)
HISTORY = Output("ticket_history", PARQUET)


def merge_into_store(
    log: MessageLog, store_path: str, output_base: str
) -> dict[str, ExportResult]:
    """Upsert the topic into a copy of the store; write rows without a valid key separately."""
    for output in STORE_MERGE_LAYOUT.values():
        require_apart(log.spark, store_path, output.below(output_base))
    columns = ["row_id", *TICKET_FIELDS]
    store = read_tickets(log.spark, store_path, columns).select(columns)
    with Workspace(log.spark) as workspace:
        tickets = _snapshot_parsed_log(log, workspace)
        rejects = store.unionByName(tickets, allowMissingColumns=True).filter(
            ~has_identity()
        )
        tables = {"merged": merge_versions(store, tickets), "set_aside": rejects}
        exports = export_all(tables, STORE_MERGE_LAYOUT, output_base)
    require_written(exports.values())
    return exports


def merge_into_archive(
    log: MessageLog, archive: DailyArchive, output_base: str
) -> DataFrame:
    """Append the latest version of each ticket not yet in the archive, and return those tickets.

    Messages without a valid ticket key overwrite the `ARCHIVE_REJECTS` output. An archive used as
    a streaming sink is rejected before anything is written.
    """
    archive.require_appendable()
    require_apart(log.spark, archive.path, ARCHIVE_REJECTS.below(output_base))
    with Workspace(log.spark) as workspace:
        tickets = _snapshot_parsed_log(log, workspace)
        ARCHIVE_REJECTS.replace(tickets.filter(~has_identity()), output_base)
        archived_keys = archive.on_the_days_of(tickets).select(*TICKET_KEY).distinct()
        unarchived = latest_versions(tickets).join(
            archived_keys, list(TICKET_KEY), "left_anti"
        )
        new_tickets = materialize(enrich(unarchived.select(*TICKET_FIELDS)))
    archive.append(new_tickets)
    return new_tickets


def write_history(log: MessageLog, output_base: str) -> DataFrame:
    """Overwrite the ticket version history table and return it."""
    log.require_apart(HISTORY.below(output_base))
    history = change_history(
        parse(log.snapshot(), [*TICKET_KEY, "type_demande", "priorite"])
    )
    return HISTORY.replace(history, output_base)


def _snapshot_parsed_log(log: MessageLog, workspace: Workspace) -> DataFrame:
    """Materialize the parsed log in one read, keeping raw payloads only for rejected messages."""
    raw_payload = F.when(~has_identity(), F.col("msg_value")).alias("msg_value")
    tickets = parse(log.snapshot()).select(*SEND_ORDER, *TICKET_FIELDS, raw_payload)
    return workspace.materialize(tickets)
