"""Named queries that parse, enrich, count and deduplicate the tickets of a `Dataset`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from guichet.operators.counts import get_top_clients, count_by, count_by_day
from guichet.operators.tickets import (
    LIVE_DATABASE_ENRICHMENT,
    decode,
    enrich,
    parse,
    with_created_time,
    with_team,
)
from guichet.schemas import ENRICHED_FIELDS, MESSAGE_ID, SEND_ORDER, TICKET_FIELDS
from guichet.sources.dataset import Dataset
from guichet.sources.files import read_tickets


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket message as unparsed text."""
    return decode(Dataset(spark, data_dir).messages())


def parse_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six ticket fields from every message; malformed messages yield nulls."""
    return parse(Dataset(spark, data_dir).messages()).select(
        *MESSAGE_ID, *TICKET_FIELDS
    )


def enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ticket with its creation timestamp and one of the four support teams."""
    return enrich(parse(Dataset(spark, data_dir).messages())).select(
        *MESSAGE_ID, *ENRICHED_FIELDS
    )


def route_team_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket in the live database schema, routed to one of the three teams."""
    tickets = enrich(
        parse(Dataset(spark, data_dir).messages()), LIVE_DATABASE_ENRICHMENT
    )
    return tickets.select(*MESSAGE_ID, *LIVE_DATABASE_ENRICHMENT.columns)


def tickets_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets by request type."""
    return _count_by_field(spark, data_dir, "type_demande")


def tickets_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets by priority."""
    return _count_by_field(spark, data_dir, "priorite")


def tickets_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets by client."""
    return _count_by_field(spark, data_dir, "client_id")


def tickets_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets by support team."""
    tickets = with_team(parse(Dataset(spark, data_dir).messages(), ["type_demande"]))
    return count_by(tickets, "equipe_support")


def tickets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's tickets by UTC creation date."""
    tickets = parse(Dataset(spark, data_dir).messages(), ["created_at"])
    return count_by_day(with_created_time(tickets))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten clients with the most tickets on the topic."""
    return get_top_clients(parse(Dataset(spark, data_dir).messages(), ["client_id"]))


def tickets_by_day_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive and outbox tickets by day. Only the archive has a timestamp column."""
    archive_counts, outbox_counts = (
        count_by_day(read_tickets(spark, Dataset(spark, data_dir).path(table))).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table in ("ticket_archive", "ticket_outbox")
    )
    return archive_counts.unionByName(outbox_counts)


def _count_by_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return count_by(parse(Dataset(spark, data_dir).messages(), [field]), field)
