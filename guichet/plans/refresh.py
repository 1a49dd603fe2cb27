"""Daily counts that scheduled runs refresh incrementally from new messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.times import utc_date
from guichet.operators.tickets import parse, with_created_time
from guichet.sinks.batch_tables import SnapshotTable
from guichet.sources.logs import MessageLog, get_end_offsets
from guichet.storage import Workspace

_KEYS = ("jour", "type_demande", "priorite")


class DailyCounts:
    """Ticket counts by creation date, type and priority.

    Each run writes a new version of the table that includes its end offsets. Counts and offsets
    are therefore committed atomically, so a failed run is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "jour date, type_demande string, priorite string, nb_tickets long"
        self._table = SnapshotTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def offsets(self) -> dict[int, int]:
        """Return the next offset to process for each partition seen so far."""
        return dict(self._table.notes().get("offsets", []))

    def refresh(self, log: MessageLog) -> bool:
        """Count the messages added since the last run and return whether there were any."""
        last_batch_id = self._table.last_batch()
        start_offsets = self.offsets()
        tickets = parse(
            log.between(start_offsets, {}), ["created_at", "type_demande", "priorite"]
        )
        dated_tickets = with_created_time(tickets).withColumn(
            "jour", utc_date("created_at_ts")
        )
        with Workspace(log.spark) as workspace:
            # Compute counts and offsets in a single read, since the log may grow between reads.
            new_counts = workspace.materialize(
                dated_tickets.groupBy("msg_partition", *_KEYS).agg(
                    F.count("*").alias("nb_tickets"),
                    F.max("msg_offset").alias("msg_offset"),
                )
            )
            end_offsets = get_end_offsets(new_counts)
            if not end_offsets:
                return False
            counts = self.read().unionByName(new_counts.select(*_KEYS, "nb_tickets"))
            self._table.write(
                counts.groupBy(*_KEYS).agg(F.sum("nb_tickets").alias("nb_tickets")),
                0 if last_batch_id is None else last_batch_id + 1,
                offsets=list((start_offsets | end_offsets).items()),
            )
        return True
