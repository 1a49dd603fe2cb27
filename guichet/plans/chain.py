"""End-to-end pipeline: publish, export, re-analyse, and reconcile the reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.errors import OutputError
from guichet.operators.counts import combine_counts
from guichet.plans.export import run_export
from guichet.plans.publishing import publish_tickets
from guichet.plans.reanalysis import run_reanalysis
from guichet.sinks.exports import require_written
from guichet.sources.logs import MessageLog


def union_reports(
    reports: Mapping[str, DataFrame], label: str = "report_name"
) -> DataFrame:
    """Union several count reports, renaming each report's first column to ``group_value``."""
    labelled_reports = [
        report.select(
            F.lit(name).alias(label),
            F.col(report.columns[0]).cast("string").alias("group_value"),
            *report.columns[1:],
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled_reports)


def run_pipeline(tickets: DataFrame, log: MessageLog, output_base: str) -> DataFrame:
    """Run the three stages in order and return a comparison of the reports they wrote."""
    publish_tickets(tickets, log).require_complete()
    exports = run_export(log, output_base)
    require_written(exports.values())
    reanalysis = run_reanalysis(log.spark, exports["tickets"].path, output_base)
    require_written(reanalysis.values())

    comparison = combine_counts(
        nb_exported=union_reports({key: exports[key].read() for key in reanalysis}),
        nb_reanalysed=union_reports(
            {key: reanalysis[key].read() for key in reanalysis}
        ),
    )
    mismatch = comparison.filter("nb_exported <> nb_reanalysed").first()
    if mismatch:
        raise OutputError(
            f"The export and the re-analysis disagree, for example on {mismatch}"
        )
    return comparison
