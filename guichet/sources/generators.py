"""Synthetic data generators for demos and load tests.

Each generator maps a counter to messages. Values are hashes of the counter and a seed, so they
are deterministic regardless of partitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.priorities import PRIORITIES
from guichet.functions.routing import KNOWN_TYPES
from guichet.functions.times import format_iso_timestamp

# Ticket IDs wrap around to 1 after this value.
_MAX_TICKET_ID = 2**31 - 1
_TICKS_PER_TASK = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Candidate values for synthetic ticket fields, sampled uniformly."""

    requests: Sequence[str]
    priorities: Sequence[str]
    types: Sequence[str] = KNOWN_TYPES
    clients: range = range(1000, 10000)


# Request texts and priorities used by the two demo producers.
VOCABULARIES = {
    "basic": Vocabulary(
        (
            "Problème connexion",
            "Erreur paiement",
            "Bug application",
            "Demande remboursement",
        ),
        ("basse", "moyenne", "haute"),
    ),
    "extended": Vocabulary(
        (
            "Problème de connexion",
            "Erreur de paiement",
            "Demande de remboursement",
            "Bug application",
            "Changement mot de passe",
            "Question facturation",
        ),
        PRIORITIES,
    ),
}


def generate_ticks(spark: SparkSession, num_rows: int) -> DataFrame:
    """Return `num_rows` ticks with a zero-based ``value`` and the current ``timestamp``."""
    return (
        spark.range(num_rows)
        .toDF("value")
        .withColumn("timestamp", F.current_timestamp())
    )


def stream_ticks(spark: SparkSession, rate: int = 1) -> DataFrame:
    """Stream `rate` ticks per second, with the same columns as `generate_ticks`."""
    num_partitions = 1 + rate // _TICKS_PER_TASK
    return spark.readStream.format("rate").load(
        rowsPerSecond=rate, numPartitions=num_partitions
    )


def synthetic_tickets(
    ticks: DataFrame, vocabulary: Vocabulary = VOCABULARIES["basic"], seed: int = 0
) -> DataFrame:
    """Generate one ticket per tick, with IDs from 1 and the tick's UTC time as ``created_at``."""

    def sample_index(field: str, choices: Sequence) -> Column:
        return F.pmod(
            F.xxhash64("value", F.lit(f"{field}/{seed}")), F.lit(len(choices))
        )

    def sample_value(field: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(choices)), sample_index(field, choices).cast("int")
        ).alias(field)

    ids = vocabulary.clients
    return ticks.select(
        (F.col("value") % _MAX_TICKET_ID + 1).cast("int").alias("ticket_id"),
        (sample_index("client_id", ids) * ids.step + ids.start)
        .cast("int")
        .alias("client_id"),
        format_iso_timestamp("timestamp").alias("created_at"),
        sample_value("demande", vocabulary.requests),
        sample_value("type_demande", vocabulary.types),
        sample_value("priorite", vocabulary.priorities),
    )


def generate_heartbeat_events(ticks: DataFrame) -> DataFrame:
    """Generate one ``event N`` heartbeat per tick. Sequence gaps indicate lost messages."""
    return ticks.select(F.format_string("event %d", "value").alias("value_text"))
