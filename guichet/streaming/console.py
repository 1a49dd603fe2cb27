"""Streaming jobs for monitoring the topic from a terminal.

Spark's built-in console sink collects an entire micro-batch to the driver just to show twenty
rows. These jobs fetch only the rows they display.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from guichet.operators.counts import count_by
from guichet.operators.tickets import decode, enrich, parse
from guichet.schemas import ENRICHED_FIELDS
from guichet.sinks.batch_tables import BatchTable
from guichet.sinks.console import preview, show_counts
from guichet.streaming.job import StreamJob


@dataclass(frozen=True)
class Monitor(StreamJob):
    """Displays new enriched tickets and running counts by type.

    It keeps running if unread offsets have expired. Pass tables to also persist the full output.
    """

    ticket_table: BatchTable | None = None
    count_table: BatchTable | None = None

    fail_on_data_loss = False

    def outputs(self, messages):
        tickets = enrich(parse(messages)).select(*ENRICHED_FIELDS)
        counts = count_by(parse(messages, ["type_demande"]), "type_demande")
        return {
            "tickets": tickets.writeStream.foreachBatch(
                _make_display_handler(preview, "new tickets", self.ticket_table)
            ),
            "counts": counts.writeStream.outputMode("complete").foreachBatch(
                _make_display_handler(show_counts, "tickets by type", self.count_table)
            ),
        }


@dataclass(frozen=True)
class Tail(StreamJob):
    """Displays new messages as raw text. Pass a table to also persist all of them."""

    table: BatchTable | None = None

    def outputs(self, messages):
        handler = _make_display_handler(preview, "new messages", self.table)
        return {"texts": decode(messages).writeStream.foreachBatch(handler)}


def _make_display_handler(
    display_fn: Callable[[str, DataFrame], None], title: str, table: BatchTable | None
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table is not None:
            table.write(batch, batch_id)
            batch = table.read_batch(batch_id)
        display_fn(f"Batch {batch_id}: {title}", batch)

    return process_batch
