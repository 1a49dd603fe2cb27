"""Named queries that replay a `Dataset`'s topic through a streaming job and return its output.

Every replay stops the job halfway and restarts it from its checkpoint.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.offsets import at_or_after
from guichet.functions.times import timestamp_literal
from guichet.operators.counts import count_by, combine_counts
from guichet.operators.tickets import decode
from guichet.plans.publishing import publish_texts
from guichet.schemas import ENRICHED_SCHEMA, MESSAGE_ID, TEXT_TOPIC
from guichet.sinks.batch_tables import AppendTable, SnapshotTable
from guichet.sources.dataset import Dataset
from guichet.sources.files import PARQUET
from guichet.sources.logs import LATEST, FolderLog, get_end_offsets
from guichet.storage import materialize, create_scratch_folder
from guichet.streaming import alerts, console, totals
from guichet.streaming.job import StreamJob
from guichet.streaming.replay import split_recording, rehearsal, replay


def stream_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console monitor and return the latest count and emitted row count per request type."""
    tickets = AppendTable(spark, create_scratch_folder(spark), ENRICHED_SCHEMA)
    counts = SnapshotTable(
        spark, create_scratch_folder(spark), totals.TypeCounts.SCHEMA
    )
    _replay_from_empty_log(
        console.Monitor(tickets, counts), Dataset(spark, data_dir).messages()
    )
    emitted_counts = count_by(tickets.read(), "type_demande")
    return combine_counts(nb_tickets=counts.read(), nb_emitted=emitted_counts)


def stream_raw_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topic and return every emitted message, decoded as text."""
    messages = Dataset(spark, data_dir).messages()
    sink = AppendTable(spark, create_scratch_folder(spark), decode(messages).schema)
    _replay_from_empty_log(console.Tail(sink), messages)
    return sink.read()


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2026, 3, 23, tzinfo=UTC),
) -> DataFrame:
    """Count tickets by type, starting from the topic's latest offsets as of `first_start`."""
    messages = Dataset(spark, data_dir).messages()
    is_new = at_or_after(
        get_end_offsets(
            messages.filter(messages.msg_ts < timestamp_literal(first_start))
        )
    )
    job = totals.TypeCounts(spark, create_scratch_folder(spark))
    replay(job, messages.filter(is_new), start=LATEST, backlog=messages.filter(~is_new))
    return job.read()


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch audit with one batch redelivered and return its totals per partition."""
    audit = _replay_and_read(totals.BatchAudit, spark, data_dir, redeliver=True)
    return audit.groupBy("msg_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("nb_rows").alias("nb_rows"),
        F.count("*").alias("nb_batches"),
    )


def stream_type_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted counts by type after a replay with one batch redelivered."""
    return _replay_and_read(totals.TypeCounts, spark, data_dir, redeliver=True)


def stream_client_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count and latest ticket for each client."""
    return _replay_and_read(totals.ClientStates, spark, data_dir)


def stream_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of the top ten clients by ticket count."""
    return _replay_and_read(totals.Leaderboard, spark, data_dir)


def stream_hourly_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by team and creation hour, excluding those sent over a day late."""
    return _replay_and_read(totals.HourlyTeamCounts, spark, data_dir)


def stream_sliding_urgent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of urgent tickets in one-hour windows that slide every 15 minutes."""
    return _replay_and_read(totals.UrgentShare, spark, data_dir)


def stream_approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct client counts per day, overall and for urgent tickets."""
    return _replay_and_read(totals.ActiveClients, spark, data_dir)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over an hour in which a team received no tickets."""
    return _replay_and_read(alerts.SilenceAlerts, spark, data_dir)


def stream_out_of_order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets created over six hours before one already delivered in the same partition."""
    return _replay_and_read(alerts.OutOfOrderAlerts, spark, data_dir)


def stream_client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more tickets from the same client."""
    return _replay_and_read(alerts.BurstAlerts, spark, data_dir)


def stream_billing_after_technical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each billing ticket to its client's technical tickets from up to a day earlier."""
    return _replay_and_read(alerts.BillingFollowUps, spark, data_dir)


def _replay_from_empty_log(
    job: StreamJob, recording: DataFrame, redeliver: bool = False
) -> None:
    """Start the job from the latest offsets (its default) on an empty log, then replay into it."""
    replay(job, recording, redeliver, start=LATEST)


def _replay_and_read(
    job_type, spark: SparkSession, data_dir: str, redeliver: bool = False
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark))
    replay(job, Dataset(spark, data_dir).messages(), redeliver)
    return job.read()
