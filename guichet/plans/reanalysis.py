"""Jobs that read an existing Parquet export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.operators.counts import build_standard_reports
from guichet.schemas import ENRICHED_FIELDS
from guichet.sinks.exports import ExportResult, Output, export, export_all
from guichet.sources.files import CSV, JSON_LINES_WITH_NULLS, read_tickets
from guichet.storage import require_apart

# Paths relative to the output base. Downstream consumers depend on these names.
_FOLDER = "analyses/post_python"
REANALYSIS_LAYOUT = {
    "type": Output(
        f"{_FOLDER}/tickets_by_type_from_parquet.json", JSON_LINES_WITH_NULLS
    ),
    "priority": Output(
        f"{_FOLDER}/tickets_by_priority_from_parquet.json", JSON_LINES_WITH_NULLS
    ),
    "team": Output(
        f"{_FOLDER}/tickets_by_team_from_parquet.json", JSON_LINES_WITH_NULLS
    ),
    "day": Output(f"{_FOLDER}/tickets_by_day_from_parquet.csv", CSV),
    "top_clients": Output(f"{_FOLDER}/top_clients_from_parquet.csv", CSV),
}
CSV_COPY = Output("tickets_enriched.csv", CSV)

_REPORT_COLUMNS = ("type_demande", "priorite", "equipe_support", "client_id")


def build_sorted_reports(
    tickets: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    """Build the five reports: top clients sorted by rank, the rest by group key with nulls last."""
    return {
        key: (
            report
            if key == "top_clients"
            else report.orderBy(F.asc_nulls_last(report.columns[0]))
        )
        for key, report in build_standard_reports(tickets, strict).items()
    }


def run_reanalysis(
    spark: SparkSession, export_path: str, output_base: str, strict: bool = False
) -> dict[str, ExportResult]:
    """Recompute and overwrite the reports, using the export's stored timestamps and teams.

    An export without stored timestamps falls back to ``created_at``; see `count_by_day`.
    """
    reports = build_sorted_reports(
        read_tickets(spark, export_path, _REPORT_COLUMNS), strict
    )
    exports = export_all(reports, REANALYSIS_LAYOUT, output_base)
    print(*exports.values(), sep="\n")
    return exports


def convert_to_csv(
    spark: SparkSession, export_path: str, output_base: str
) -> ExportResult:
    """Copy the export to ``tickets_enriched.csv`` below the base, with every value intact."""
    require_apart(spark, export_path, CSV_COPY.below(output_base))
    tickets = read_tickets(spark, export_path)
    columns = [name for name in ENRICHED_FIELDS if name in tickets.columns]
    return export(tickets.select(*columns), CSV_COPY, output_base)
