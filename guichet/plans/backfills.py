"""Backfill jobs that reprocess historical data."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.routing import FOUR_TEAMS, Routing
from guichet.functions.times import timestamp_literal
from guichet.operators.tickets import EXPORT_ENRICHMENT, enrich, parse, with_team
from guichet.schemas import ENRICHED_FIELDS, MESSAGE_ID
from guichet.sinks.exports import Output
from guichet.sources.files import PARQUET, read_tickets
from guichet.sources.logs import MessageLog
from guichet.storage import require_apart

logger = logging.getLogger(__name__)

REPROCESSED = Output("tickets_reprocessed", PARQUET)
REROUTED = Output("tickets_rerouted", PARQUET)


@dataclass(frozen=True)
class ReplayedRange:
    """The replayed offset range of each partition, and the resulting enriched tickets."""

    offsets: dict[int, range]
    tickets: DataFrame


def replay_time_range(log: MessageLog, start: datetime, end: datetime) -> ReplayedRange:
    """Reprocess the log between two timestamps.

    As on a broker, each timestamp resolves to the first offset sent at or after it. Every message
    between the two offsets is included, even if its own timestamp is outside the range.
    """

    def offset_for_time(ts: datetime):
        offset = F.min(
            F.when(F.col("msg_ts") >= timestamp_literal(ts), F.col("msg_offset"))
        )
        return F.coalesce(offset, F.max("msg_offset") + 1)

    bounds = (
        log.snapshot().groupBy("msg_partition").agg(*map(offset_for_time, (start, end)))
    )
    offsets = {
        partition: range(lo, max(lo, hi))
        for partition, lo, hi in sorted(bounds.collect())
    }
    for partition, span in offsets.items():
        logger.info(
            "Partition %d: from offset %d to before %d",
            partition,
            span.start,
            span.stop,
        )
    messages = log.within(offsets)
    return ReplayedRange(
        offsets, enrich(parse(messages)).select(*MESSAGE_ID, *ENRICHED_FIELDS)
    )


def reroute_export(
    spark: SparkSession,
    export_path: str,
    output_base: str,
    routing: Routing = FOUR_TEAMS,
) -> DataFrame:
    """Write a copy of the export rerouted by `routing`, and return counts by old and new team."""
    require_apart(spark, export_path, REROUTED.below(output_base))
    tickets = read_tickets(spark, export_path, ENRICHED_FIELDS)
    REROUTED.replace(
        with_team(tickets, replace(EXPORT_ENRICHMENT, routing=routing)), output_base
    )

    assignments = tickets.select(
        F.col("equipe_support").alias("stored_team"),
        routing.destination().alias("new_team"),
        "created_at_ts",
    )
    return assignments.groupBy("stored_team", "new_team").agg(
        F.count("*").alias("nb_tickets"),
        (~F.col("stored_team").eqNullSafe(F.col("new_team"))).alias("changed"),
        F.min("created_at_ts").alias("first_created"),
        F.max("created_at_ts").alias("last_created"),
    )
