"""The main batch job: export a snapshot of the ticket topic with five count reports."""

from guichet.operators.counts import build_standard_reports
from guichet.operators.tickets import enrich, parse
from guichet.schemas import ENRICHED_FIELDS
from guichet.sinks.console import preview, show_counts
from guichet.sinks.exports import ExportResult, Output, export, export_all
from guichet.sources.files import CSV, JSON_LINES, PARQUET
from guichet.sources.logs import MessageLog
from guichet.storage import materialize

# Directories relative to the output base. Downstream consumers depend on these names.
EXPORT_LAYOUT = {
    "tickets": Output("tickets_enriched_parquet", PARQUET),
    "type": Output("tickets_by_type_json", JSON_LINES),
    "priority": Output("analyses/tickets_by_priority_json", JSON_LINES),
    "team": Output("analyses/tickets_by_team_json", JSON_LINES),
    "day": Output("analyses/tickets_by_day_csv", CSV),
    "top_clients": Output("analyses/top_clients_csv", CSV),
}


def run_export(log: MessageLog, output_base: str) -> dict[str, ExportResult]:
    """Overwrite the six outputs and return the result of each, keyed like `EXPORT_LAYOUT`.

    The log is read and parsed once, into the Parquet output. The reports are computed from that
    output, so they stay consistent with it even as the topic grows. If the Parquet write fails,
    the reports are still exported from a temporary copy.
    """
    for output in EXPORT_LAYOUT.values():
        log.require_apart(output.below(output_base))
    tickets = enrich(parse(log.snapshot())).select(*ENRICHED_FIELDS)
    ticket_export = export(tickets, EXPORT_LAYOUT["tickets"], output_base)
    snapshot = ticket_export.read() if ticket_export.written else materialize(tickets)
    reports = export_all(build_standard_reports(snapshot), EXPORT_LAYOUT, output_base)

    type_report = reports["type"]
    preview("Enriched tickets", snapshot, full_width=False)
    show_counts(
        "Tickets by type",
        type_report.read() if type_report.written else type_report.rows,
    )
    print(ticket_export, *reports.values(), sep="\n")
    return {"tickets": ticket_export, **reports}
