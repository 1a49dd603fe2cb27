"""Named reports over a `Dataset`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.analytics import (
    clients,
    consumers,
    contacts,
    delays,
    log_health,
    quality,
    requests,
    restatements,
    senders,
    surges,
    workload,
)
from guichet.operators.tickets import enrich, parse, with_team
from guichet.schemas import TICKET_KEY, TICKET_TOPIC
from guichet.sources.dataset import Dataset


def log_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offset range, volume and skew of each partition of both topics."""
    return log_health.summarize_partitions(Dataset(spark, data_dir).all_messages())


def partition_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent message keys in each partition of the ticket topic."""
    return log_health.find_hot_keys(Dataset(spark, data_dir).messages())


def counter_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing heartbeats, duplicate heartbeats and producer restarts on the text topic."""
    return log_health.audit_sequence_numbers(Dataset(spark, data_dir).text_messages())


def sender_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the runs of each producer's ticket counter, with a row per missing ID range.

    A row with no run counts the tickets that could not be assigned to one.
    """
    return senders.recover_runs(Dataset(spark, data_dir).messages()).report()


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    dataset = Dataset(spark, data_dir)
    return consumers.compute_consumer_lag(dataset.all_messages(), dataset.commits())


def consumer_commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit latency on the ticket topic per consumer group and day."""
    dataset = Dataset(spark, data_dir)
    commits = dataset.commits().filter(F.col("topic") == TICKET_TOPIC)
    return consumers.compute_commit_latency(dataset.messages(), commits).drop("topic")


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds, which explain duplicates among stored tickets."""
    dataset = Dataset(spark, data_dir)
    return consumers.find_offset_rewinds(dataset.all_messages(), dataset.commits())


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the delay between creating and sending a ticket."""
    return delays.compute_daily_percentiles(Dataset(spark, data_dir).messages())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles per partition and overall, for tuning streaming watermarks."""
    return delays.estimate_delay_quantiles(Dataset(spark, data_dir).messages())


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and string length of each archive column."""
    return quality.profile_columns(Dataset(spark, data_dir).archive())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and value types that producers send, and when each first appeared."""
    return quality.detect_schema_drift(Dataset(spark, data_dir).messages())


def ticket_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by multiple tickets across the archive and the topic."""
    dataset = Dataset(spark, data_dir)
    return quality.find_reused_ids(
        dataset.archive(), parse(dataset.messages(), TICKET_KEY)
    )


def catch_all_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List request types routed to the catch-all team and identify likely misspellings."""
    messages = Dataset(spark, data_dir).messages()
    return quality.find_unmatched_types(parse(messages, ["client_id", "type_demande"]))


def routing_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exports' four-team routing with the database's three-team routing, by day."""
    return workload.compare_routing(_load_enriched_tickets(spark, data_dir))


def team_priority_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets per team and day, pivoted by priority."""
    return workload.pivot_by_priority(
        _load_enriched_tickets(spark, data_dir, "priorite")
    )


def team_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's triage queue from the topic: most urgent first, then oldest."""
    return workload.build_triage_queue(
        _load_enriched_tickets(spark, data_dir, "ticket_id", "priorite")
    )


def ticket_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived tickets by day, type, priority and team, with all subtotals."""
    return workload.build_counts_cube(Dataset(spark, data_dir).archive())


def daily_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket counts per team as restated at each daily close."""
    return restatements.compute_team_count_restatements(
        Dataset(spark, data_dir).messages()
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily volume, seven-day mean, weekly change and running total."""
    return workload.compute_volume_trend(Dataset(spark, data_dir).archive())


def local_hour_load_profile(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Count each team's tickets by local weekday and hour, for shift planning."""
    return workload.compute_weekly_load_profile(
        Dataset(spark, data_dir).archive(), zone
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents: hours when a request type far exceeds its baseline volume."""
    return surges.detect_spikes(Dataset(spark, data_dir).archive())


def peak_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per team and day."""
    return surges.compute_peak_load(Dataset(spark, data_dir).archive())


def team_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each team's backlog, assuming it is staffed for its mean daily volume."""
    return workload.compute_backlog(Dataset(spark, data_dir).archive())


def top_requests_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent request texts per type, as candidates for canned replies."""
    return requests.get_top_requests(Dataset(spark, data_dir).archive())


def rising_request_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten trending words, to identify emerging issues."""
    return requests.find_trending_words(Dataset(spark, data_dir).archive())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 random tickets per team and priority, for quality control."""
    messages = Dataset(spark, data_dir).messages()
    tickets = parse(messages, ["ticket_id", "demande", "type_demande", "priorite"])
    return requests.stratified_sample(with_team(tickets))


def top_clients_per_team_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by ticket count per team and month."""
    return clients.get_monthly_top_clients(Dataset(spark, data_dir).archive())


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per client, for support agents."""
    return clients.build_client_profiles(Dataset(spark, data_dir).archive())


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by ticket count, with their cumulative share of tickets."""
    return clients.compute_client_concentration(Dataset(spark, data_dir).archive())


def client_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly client retention, with cohorts defined by the week of the first ticket."""
    return clients.compute_cohort_retention(Dataset(spark, data_dir).archive())


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's distinct client count per day, per month and overall."""
    return clients.estimate_distinct_clients(Dataset(spark, data_dir).archive())


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that each account for at least 0.5% of the topic's tickets."""
    return clients.find_heavy_hitter_clients(
        parse(Dataset(spark, data_dir).messages(), ["client_id"])
    )


def client_contact_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's tickets into sessions separated by more than a day of inactivity."""
    return contacts.sessionize_tickets(Dataset(spark, data_dir).archive())


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of contacts that the client followed up within seven days."""
    return contacts.compute_repeat_contact_rate(Dataset(spark, data_dir).archive())


def priority_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat contacts within a day with the same client and type but a higher priority."""
    return contacts.find_escalations(Dataset(spark, data_dir).archive())


def request_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean gap of type transitions between a client's contacts."""
    return contacts.compute_type_transitions(Dataset(spark, data_dir).archive())


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived ticket to the root of its citation thread."""
    return contacts.resolve_ticket_threads(Dataset(spark, data_dir).archive())


def _load_enriched_tickets(
    spark: SparkSession, data_dir: str, *more_fields: str
) -> DataFrame:
    messages = Dataset(spark, data_dir).messages()
    return enrich(parse(messages, ["created_at", "type_demande", *more_fields]))
