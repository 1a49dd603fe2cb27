"""Streaming aggregations stored in tables that each batch updates incrementally.

None of these jobs sets a watermark. Producer clock skew and outages would cause it to drop valid
tickets, and the windowed aggregations keep only a few state rows per hour.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guichet.functions.priorities import is_urgent
from guichet.functions.sketches import hll_sketch
from guichet.functions.times import DAY, to_micros, micros_between, utc_date
from guichet.operators.counts import TOP_CLIENTS, client_ranking_order, count_by
from guichet.operators.tickets import enrich, filter_not_null, parse, with_created_time
from guichet.schemas import ENRICHED_FIELDS, SEND_ORDER
from guichet.session import ROCKSDB_STATE_CONF
from guichet.sinks.batch_tables import AppendTable, SnapshotTable, UpsertTable
from guichet.storage import cached
from guichet.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table.

    Rows hold totals rather than increments, so batch writes are idempotent.
    """

    SCHEMA: str
    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self.SCHEMA, self.KEY)

    @abstractmethod
    def totals(self, messages: DataFrame) -> DataFrame:
        """Aggregate the messages into the columns of `SCHEMA`."""

    def outputs(self, messages):
        writer = self.totals(messages).writeStream.outputMode("update")
        return {"totals": writer.foreachBatch(self.table.upsert)}

    def read(self) -> DataFrame:
        return self.table.read()


class TypeCounts(RunningTotals):
    """Counts tickets by request type."""

    SCHEMA = "type_demande string, nb_tickets long"
    KEY = ("type_demande",)

    def totals(self, messages):
        return count_by(parse(messages, self.KEY), *self.KEY)


class ClientStates(RunningTotals):
    """Tracks each client's ticket count and most recently created ticket."""

    SCHEMA = (
        "client_id int, nb_tickets long, "
        "last_ticket_id int, last_created timestamp, last_type string, last_priorite string"
    )
    KEY = ("client_id",)
    spark_settings = ROCKSDB_STATE_CONF

    def totals(self, messages):
        detail_cols = ("ticket_id", "type_demande", "priorite")
        tickets = with_created_time(
            parse(messages, ["client_id", "created_at", *detail_cols])
        )
        latest_ticket = F.max(
            F.struct("created_at_ts", *SEND_ORDER, *detail_cols)
        ).alias("newest")
        return (
            filter_not_null(tickets, "client_id")
            .groupBy("client_id")
            .agg(F.count("*").alias("nb_tickets"), latest_ticket)
            .select(
                "client_id",
                "nb_tickets",
                F.col("newest.ticket_id").alias("last_ticket_id"),
                F.col("newest.created_at_ts").alias("last_created"),
                F.col("newest.type_demande").alias("last_type"),
                F.col("newest.priorite").alias("last_priorite"),
            )
        )


class HourlyTeamCounts(RunningTotals):
    """Counts tickets by team and creation hour.

    Tickets with no valid creation time, or sent more than `allowed_delay` after it, are quarantined
    in ``set_aside``. Lateness depends only on the message's timestamps, not on processing time.
    """

    SCHEMA = "hour_start timestamp, equipe_support string, nb_tickets long"
    KEY = ("hour_start", "equipe_support")

    def __init__(self, spark: SparkSession, path: str, allowed_delay: timedelta = DAY):
        super().__init__(spark, f"{path}/counts")
        self.set_aside_path = f"{path}/set_aside"
        self.allowed_delay = allowed_delay

    def totals(self, messages):
        tickets = enrich(parse(messages, ["created_at", "type_demande"])).filter(
            self._on_time()
        )
        counts = count_by(
            tickets, F.window("created_at_ts", "1 hour"), "equipe_support"
        )
        return counts.withColumn("hour_start", F.col("window.start"))

    def outputs(self, messages):
        quarantined = with_created_time(parse(messages, ["created_at"])).filter(
            ~self._on_time()
        )
        tickets = enrich(parse(quarantined.select(messages.columns))).select(
            *SEND_ORDER, *ENRICHED_FIELDS
        )
        writer = tickets.writeStream.format("parquet").option(
            "path", self.set_aside_path
        )
        return {**super().outputs(messages), "set_aside": writer}

    def _on_time(self) -> Column:
        delay = micros_between("created_at_ts", "msg_ts")
        return F.coalesce(delay <= to_micros(self.allowed_delay), F.lit(False))


class UrgentShare(RunningTotals):
    """Tracks the share of urgent tickets in one-hour windows that slide every 15 minutes.

    The table counts each message once, in a 15-minute tumbling window. Each hour sums four of these.
    """

    SCHEMA = "quarter_start timestamp, nb_tickets long, nb_urgent long"
    KEY = ("quarter_start",)

    def totals(self, messages):
        return (
            parse(messages, ["priorite"])
            .groupBy(F.window("msg_ts", "15 minutes"))
            .agg(
                F.count("*").alias("nb_tickets"),
                F.count_if(is_urgent()).alias("nb_urgent"),
            )
            .withColumn("quarter_start", F.col("window.start"))
        )

    def read(self):
        return (
            self.table.read()
            .groupBy(F.window("quarter_start", "60 minutes", "15 minutes"))
            .agg(
                F.sum("nb_tickets").alias("nb_tickets"),
                F.sum("nb_urgent").alias("nb_urgent"),
            )
            .select(
                F.col("window.start").alias("window_start"), "nb_tickets", "nb_urgent"
            )
            .withColumn("urgent_share", F.col("nb_urgent") / F.col("nb_tickets"))
        )


class ActiveClients(RunningTotals):
    """Estimates distinct clients per day, overall and for urgent tickets."""

    SCHEMA = (
        "jour date, nb_tickets long, approx_clients long, approx_urgent_clients long"
    )
    KEY = ("jour",)

    def totals(self, messages):
        urgent_client_id = F.when(is_urgent(), F.col("client_id"))
        return (
            parse(messages, ["client_id", "priorite"])
            .groupBy(utc_date("msg_ts").alias("jour"))
            .agg(
                F.count("*").alias("nb_tickets"),
                hll_sketch("client_id").alias("approx_clients"),
                hll_sketch(urgent_client_id).alias("approx_urgent_clients"),
            )
        )


class Leaderboard(StreamJob):
    """Publishes the top clients by ticket count after each batch.

    Counts only increase, so the new top N comes from the previous top N and the clients updated in
    the batch. Other clients' counts are never read.
    """

    SCHEMA = "client_rank int, client_id int, nb_tickets long"
    spark_settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, path: str, size: int = TOP_CLIENTS):
        self.table = SnapshotTable(spark, path, self.SCHEMA)
        self.size = size

    def outputs(self, messages):
        counts = count_by(parse(messages, ["client_id"]), "client_id")
        return {
            "leaders": counts.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        candidates = updated_counts.orderBy(*client_ranking_order()).limit(self.size)
        top_clients = (
            candidates.unionByName(self.table.read(before=batch_id).drop("client_rank"))
            .groupBy("client_id")
            .agg(F.max("nb_tickets").alias("nb_tickets"))
            .orderBy(*client_ranking_order())
            .limit(self.size)
        )
        rank = F.row_number().over(Window.orderBy(*client_ranking_order()))
        self.table.write(top_clients.withColumn("client_rank", rank), batch_id)


class BatchAudit(StreamJob):
    """Records the offset range and message count for each batch and partition."""

    SCHEMA = "batch_id long, msg_partition int, first_offset long, last_offset long, nb_rows long"

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, self.SCHEMA)

    def outputs(self, messages):
        offsets = messages.select("msg_partition", "msg_offset")
        return {"audit": offsets.writeStream.foreachBatch(self._record)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        partition_stats = batch.groupBy("msg_partition").agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("nb_rows"),
        )
        with cached(partition_stats) as cached_stats:
            if not cached_stats.isEmpty():
                self.table.write(cached_stats, batch_id)
