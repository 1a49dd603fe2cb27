"""Schemas for tickets, log messages and offset commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Names of the two topics and the main consumer group, shared with producers and consumers.
TICKET_TOPIC = "client_tickets"
TEXT_TOPIC = "events"
TICKET_GROUP = "ticket-group"


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Ticket payload fields, as named by the producers.
TICKET_SCHEMA = StructType(
    _fields(
        ticket_id=IntegerType(),
        client_id=IntegerType(),
        created_at=StringType(),
        demande=StringType(),
        type_demande=StringType(),
        priorite=StringType(),
    )
)

ENRICHED_SCHEMA = StructType(
    TICKET_SCHEMA.fields
    + _fields(created_at_ts=TimestampType(), equipe_support=StringType())
)

STORE_SCHEMA = StructType(
    _fields(row_id=LongType())
    + TICKET_SCHEMA.fields
    + _fields(stored_at=TimestampType())
)

MESSAGE_SCHEMA = StructType(
    _fields(
        msg_offset=LongType(),
        msg_partition=IntegerType(),
        topic=StringType(),
        msg_key=BinaryType(),
        msg_value=BinaryType(),
        msg_ts=TimestampType(),
        msg_ts_type=IntegerType(),
    )
)

COMMIT_SCHEMA = StructType(
    _fields(
        group_id=StringType(),
        topic=StringType(),
        msg_partition=IntegerType(),
        next_offset=LongType(),
        committed_at=TimestampType(),
    )
)

TICKET_FIELDS = tuple(TICKET_SCHEMA.names)
ENRICHED_FIELDS = tuple(ENRICHED_SCHEMA.names)

# Producers reset their counters, so ticket_id alone is not a unique key.
TICKET_KEY = ("ticket_id", "client_id", "created_at")
# Fields that a correction may change.
CONTENT_FIELDS = ("demande", "type_demande", "priorite")

MESSAGE_ID = ("msg_partition", "msg_offset")
# A total order over the messages of one topic; the latest message sorts last.
SEND_ORDER = ("msg_ts", *MESSAGE_ID)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
