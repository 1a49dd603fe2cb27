"""Streaming alerts on patterns that span multiple messages.

Partitions progress independently, so a late-arriving message can invalidate earlier results.
These jobs update their previous output instead of dropping late data.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guichet.functions.offsets import lookup_by_partition
from guichet.functions.priorities import is_urgent
from guichet.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    time_bucket,
    shift_timestamp,
)
from guichet.operators.joins import Lookup
from guichet.operators.ordered import MaxBefore, OrderedBlocks, RunningSum
from guichet.operators.tickets import (
    filter_not_null,
    parse,
    with_created_time,
    with_team,
)
from guichet.schemas import MESSAGE_ID, SEND_ORDER
from guichet.sinks.batch_tables import AppendTable, SnapshotTable, UpsertTable
from guichet.storage import cached, scratch_scope
from guichet.streaming.job import StreamJob


class SilenceAlerts(StreamJob):
    """Reports gaps longer than `max_gap` in which a team received no tickets.

    ``resumed_at`` is null for an ongoing gap, which is measured against the latest message across
    all teams. A reportable gap cannot fit inside one time bucket of length `max_gap`, so the state
    holds only the first and last message timestamps per team and bucket.
    """

    SCHEMA = "equipe_support string, silent_since timestamp, resumed_at timestamp"

    def __init__(self, spark: SparkSession, path: str, max_gap: timedelta = HOUR):
        self.table = SnapshotTable(spark, path, self.SCHEMA)
        self.patience = max_gap

    def outputs(self, messages):
        buckets = (
            with_team(parse(messages, ["type_demande"]))
            .groupBy(
                "equipe_support", time_bucket("msg_ts", self.patience).alias("period")
            )
            .agg(
                F.min("msg_ts").alias("first_sent"), F.max("msg_ts").alias("last_sent")
            )
        )
        return {
            "alerts": buckets.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        window = Window.partitionBy("equipe_support").orderBy("period")
        with cached(batch) as buckets:
            latest_micros = buckets.agg(F.max(F.unix_micros("last_sent"))).collect()[0][
                0
            ]
            latest_ts = F.timestamp_micros(F.lit(latest_micros).cast("long"))
            gaps = buckets.select(
                "equipe_support",
                F.col("last_sent").alias("silent_since"),
                F.lead("first_sent").over(window).alias("resumed_at"),
            )
            gap_micros = micros_between(
                "silent_since", F.coalesce("resumed_at", latest_ts)
            )
            self.table.write(
                gaps.filter(gap_micros > to_micros(self.patience)), batch_id
            )


class OutOfOrderAlerts(StreamJob):
    """Flags tickets created more than `tolerance` before a preceding ticket in their partition.

    The maximum creation time per partition is saved along with each micro-batch's alerts.
    """

    SCHEMA = "msg_partition int, msg_offset long, created_at_ts timestamp, newest_before timestamp"

    def __init__(self, spark: SparkSession, path: str, tolerance: timedelta = 6 * HOUR):
        self.table = AppendTable(spark, path, self.SCHEMA)
        self.tolerance = tolerance

    def outputs(self, messages):
        tickets = with_created_time(parse(messages, ["created_at"]))
        events = tickets.select(*MESSAGE_ID, "created_at_ts")
        return {"alerts": events.writeStream.foreachBatch(self._flag)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _flag(self, batch: DataFrame, batch_id: int) -> None:
        max_times = dict(self.table.notes(before=batch_id).get("newest", []))
        previous_max = lookup_by_partition(max_times)
        with cached(filter_not_null(batch, "created_at_ts")) as events:
            blocks = OrderedBlocks(events, ["msg_partition"], ["msg_offset"])
            with_max = blocks.scan(
                events, in_batch=MaxBefore("created_at_ts")
            ).withColumn(
                "newest_before",
                F.greatest("in_batch", F.timestamp_micros(previous_max)),
            )
            is_late = micros_between("created_at_ts", "newest_before") > to_micros(
                self.tolerance
            )
            updated_max = F.greatest(
                F.max(F.unix_micros("created_at_ts")), previous_max
            )
            max_times.update(events.groupBy("msg_partition").agg(updated_max).collect())
            self.table.write(
                with_max.filter(is_late), batch_id, newest=list(max_times.items())
            )


class BurstAlerts(StreamJob):
    """Finds client sessions of at least `min_tickets`, with consecutive tickets under `gap` apart.

    Each micro-batch is pre-aggregated into one partial session per client and time bucket of
    length `gap`, then merged with nearby stored sessions. A session merged into one that starts
    earlier remains as a tombstone row with a ticket count of zero.
    """

    SCHEMA = "client_id int, burst_start timestamp, burst_end timestamp, nb_tickets long, nb_urgent long"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = timedelta(minutes=30),
        min_tickets: int = 3,
    ):
        key_columns = ["client_id", "burst_start"]
        self.sessions = UpsertTable(
            spark, path, self.SCHEMA, key_columns, sorted_by=key_columns
        )
        self.gap = gap
        self.min_tickets = min_tickets

    def outputs(self, messages):
        tickets = filter_not_null(
            parse(messages, ["client_id", "priorite"]), "client_id"
        )
        events = tickets.select("client_id", "msg_ts", is_urgent().alias("urgent"))
        return {"sessions": events.writeStream.foreachBatch(self._extend_sessions)}

    def read(self) -> DataFrame:
        return self.sessions.read().filter(F.col("nb_tickets") >= self.min_tickets)

    def _extend_sessions(self, batch: DataFrame, batch_id: int) -> None:
        buckets = batch.groupBy(
            "client_id", time_bucket("msg_ts", self.gap).alias("period")
        ).agg(
            F.min("msg_ts").alias("burst_start"),
            F.max("msg_ts").alias("burst_end"),
            F.count("*").alias("nb_tickets"),
            F.count_if("urgent").alias("nb_urgent"),
            F.lit(False).alias("stored"),
        )
        with cached(buckets.drop("period")) as incoming, scratch_scope():
            scope = _BatchScope(incoming, "burst_start", self.gap)
            scope_filter = partial(scope.select, first="burst_start", last="burst_end")
            stored = (
                self.sessions.read(before=batch_id, narrow=scope_filter)
                .filter(F.col("nb_tickets") > 0)
                .withColumn("stored", F.lit(True))
            )
            self.sessions.upsert(
                self._changed_sessions(incoming.unionByName(stored)), batch_id
            )

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        start = F.col("burst_start")
        is_stored = F.col("stored")
        window = Window.partitionBy("client_id").orderBy(start, is_stored)
        prev_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = F.coalesce(
            micros_between(prev_end, start) < to_micros(self.gap), F.lit(False)
        )
        sessions = partial_sessions.withColumn(
            "opens_at", F.when(~within_gap, start)
        ).withColumn("session_start", F.max("opens_at").over(window))
        # Each row counts toward its merged session; a superseded session also emits a tombstone.
        row_key = F.when(is_stored, start).otherwise(F.col("session_start"))
        keys = F.array_distinct(F.array("session_start", row_key))
        weight = (F.col("key") == F.col("session_start")).cast("int")
        return (
            sessions.withColumn("key", F.explode(keys))
            .groupBy("client_id", "key")
            .agg(
                F.max("burst_end").alias("burst_end"),
                F.sum(F.col("nb_tickets") * weight).alias("nb_tickets"),
                F.sum(F.col("nb_urgent") * weight).alias("nb_urgent"),
                F.bool_or(~is_stored | (weight == 0)).alias("changed"),
            )
            .filter("changed")
            .withColumnRenamed("key", "burst_start")
        )


class BillingFollowUps(StreamJob):
    """Counts the client's technical tickets in the `lookback` window before each billing ticket.

    A join would pair every billing ticket of a high-volume client with every technical ticket.
    Instead, each technical ticket adds 1 to a running sum when sent and -1 after `lookback`.
    """

    FACTS = "msg_ts timestamp, msg_partition int, msg_offset long, client_id int, technical boolean"
    SCHEMA = (
        "msg_partition int, msg_offset long, client_id int, "
        "nb_technical long, last_technical_ts timestamp"
    )
    # Tie-break order for events with the same timestamp, making both window bounds inclusive.
    _ENTERS, _ASKS, _LEAVES = range(3)

    def __init__(self, spark: SparkSession, path: str, lookback: timedelta = DAY):
        self.facts = AppendTable(
            spark, f"{path}/tickets_seen", self.FACTS, ["client_id", "msg_ts"]
        )
        self.table = UpsertTable(spark, f"{path}/follow_ups", self.SCHEMA, MESSAGE_ID)
        self.lookback = lookback

    def outputs(self, messages):
        request_type = F.col("type_demande")
        is_technical = (request_type == "technique") & F.isnotnull("client_id")
        facts = (
            parse(messages, ["client_id", "type_demande"])
            .filter(is_technical | (request_type == "facturation"))
            .select(*SEND_ORDER, "client_id", is_technical.alias("technical"))
        )
        return {"follow_ups": facts.writeStream.foreachBatch(self._revise)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert new billing tickets and existing ones affected by a new technical ticket."""
        self.facts.write(batch, batch_id)
        new = self.facts.read_batch(batch_id).withColumn("new", F.lit(True))
        with scratch_scope():
            stored = self.facts.read(before=batch_id).withColumn("new", F.lit(False))
            in_scope = _BatchScope(new, "msg_ts", self.lookback).select(
                stored, "msg_ts", "msg_ts"
            )
            with cached(new.unionByName(in_scope)) as facts:
                self.table.upsert(self._affected(facts), batch_id)

    def _affected(self, facts: DataFrame) -> DataFrame:
        step = F.col("step")
        msg_ts = F.col("msg_ts")
        is_new = F.col("new")
        steps = F.when(F.col("technical"), F.lit([self._ENTERS, self._LEAVES]))
        ts = F.when(
            step == self._LEAVES, shift_timestamp(msg_ts, self.lookback)
        ).otherwise(msg_ts)
        events = facts.withColumn(
            "step", F.explode(steps.otherwise(F.lit([self._ASKS])))
        )
        events = events.withColumn("at", ts)
        delta = F.when(step == self._ENTERS, 1).when(step == self._LEAVES, -1)
        counts = OrderedBlocks(events, ["client_id"], ["at", "step", *MESSAGE_ID]).scan(
            events,
            nb_technical=RunningSum(delta),
            nb_new=RunningSum(F.when(is_new, delta)),
            latest=MaxBefore(F.when(step == self._ENTERS, msg_ts)),
        )
        updates = counts.filter((step == self._ASKS) & (is_new | (F.col("nb_new") > 0)))
        last_technical_ts = F.when(F.col("nb_technical") > 0, F.col("latest"))
        return updates.withColumn("last_technical_ts", last_technical_ts)


class _BatchScope:
    """Prunes stored rows to a micro-batch's clients and their active or adjacent time buckets.

    This keeps processing cost proportional to the batch size rather than the total stored data.
    """

    # Up to this many client IDs are pushed down as an IN filter, so the scan can skip other pages.
    _NAMED_CLIENTS = 1000

    def __init__(self, batch: DataFrame, time_column: str, bucket_size: timedelta):
        self._length = to_micros(bucket_size)
        buckets = F.collect_set(time_bucket(time_column, bucket_size)).alias("periods")
        clients = filter_not_null(batch, "client_id").groupBy("client_id").agg(buckets)
        self._clients = Lookup(clients, ["client_id"])

    def select(self, stored: DataFrame, first: str, last: str) -> DataFrame:
        """Return the stored rows whose time range from `first` to `last` overlaps this scope."""

        def overlaps(min_bucket: Column, max_bucket: Column) -> Column:
            start = (min_bucket - 1) * self._length
            end = (max_bucket + 2) * self._length
            return (F.col(last) >= F.timestamp_micros(start)) & (
                F.col(first) < F.timestamp_micros(end)
            )

        clients = self._clients.table
        bounds = clients.agg(
            F.min(F.array_min("periods")), F.max(F.array_max("periods"))
        ).first()
        pruned = stored.filter(
            overlaps(*(F.lit(bucket).cast("long") for bucket in bounds))
        )
        client_ids = [
            row[0] for row in clients.select("client_id").take(self._NAMED_CLIENTS + 1)
        ]
        if len(client_ids) <= self._NAMED_CLIENTS:
            pruned = pruned.filter(
                f"client_id IN ({', '.join(map(str, client_ids)) or 'NULL'})"
            )
        in_scope = F.exists("periods", lambda bucket: overlaps(bucket, bucket))
        return (
            self._clients.attach_to(pruned, "inner")
            .filter(in_scope)
            .select(*stored.columns)
        )
