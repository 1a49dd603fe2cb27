"""Transform log messages into enriched tickets. Every step supports batch and streaming input."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from guichet.functions.payloads import (
    PARSER_OPTIONS,
    CORRUPT_RECORD_COL,
    extract_int_field,
    is_json_object,
    message_text,
)
from guichet.functions.priorities import has_known_priority
from guichet.functions.routing import FOUR_TEAMS, THREE_TEAMS, Routing
from guichet.functions.times import parse_iso_timestamp
from guichet.schemas import MESSAGE_ID, TICKET_FIELDS, TICKET_SCHEMA

VALID = "valid"


@dataclass(frozen=True)
class Enrichment:
    """Names of the added timestamp and team columns, and the routing rules that assign the team."""

    time_column: str
    team_column: str
    routing: Routing

    @property
    def columns(self) -> tuple[str, ...]:
        return (*TICKET_FIELDS, self.time_column, self.team_column)


EXPORT_ENRICHMENT = Enrichment("created_at_ts", "equipe_support", FOUR_TEAMS)
LIVE_DATABASE_ENRICHMENT = Enrichment("created_ts", "support_team", THREE_TEAMS)


def decode(messages: DataFrame) -> DataFrame:
    """Return each message's log position and its value as unparsed text."""
    return messages.select(*MESSAGE_ID, message_text().alias("value_text"))


def parse(messages: DataFrame, fields: Sequence[str] = TICKET_FIELDS) -> DataFrame:
    """Add the parsed ticket fields to each message; pass a subset as `fields` to skip the rest.

    No message is dropped: one that is not a JSON object yields nulls, and a type mismatch sets
    only the affected field to null.
    """
    schema = StructType([TICKET_SCHEMA[name] for name in fields]).add(
        CORRUPT_RECORD_COL, "string"
    )
    ticket = F.from_json(F.col("msg_value").cast("string"), schema, PARSER_OPTIONS)
    # The generator blocks predicate pushdown, so filters never repeat the JSON parse.
    parsed = messages.select("*", F.inline(F.array(ticket)))
    # If a key is duplicated and its last value is not an integer, the parser keeps the first.
    # The few corrupt records are therefore reparsed on a slower path.
    corrupt = F.col(CORRUPT_RECORD_COL)
    id_cols = {
        name: F.when(corrupt.isNull(), F.col(name)).otherwise(
            extract_int_field(corrupt, name)
        )
        for name in fields
        if TICKET_SCHEMA[name].dataType == IntegerType()
    }
    return parsed.withColumns(id_cols).drop(CORRUPT_RECORD_COL)


def with_created_time(
    tickets: DataFrame, enrichment: Enrichment = EXPORT_ENRICHMENT
) -> DataFrame:
    return tickets.withColumn(
        enrichment.time_column, parse_iso_timestamp(F.col("created_at"))
    )


def with_team(
    tickets: DataFrame, enrichment: Enrichment = EXPORT_ENRICHMENT
) -> DataFrame:
    return tickets.withColumn(enrichment.team_column, enrichment.routing.destination())


def enrich(tickets: DataFrame, enrichment: Enrichment = EXPORT_ENRICHMENT) -> DataFrame:
    """Add the creation timestamp (null if unparseable) and the support team."""
    return with_team(with_created_time(tickets, enrichment), enrichment)


def filter_not_null(tickets: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike ``dropna``, this is pushed down to the scan."""
    return tickets.filter(reduce(and_, map(F.isnotnull, columns)))


def is_readable(parsed_fields: Sequence[str] = TICKET_FIELDS) -> Column:
    """Check whether a parsed message was a JSON object. Only all-null tickets are reparsed."""
    has_any_field = reduce(or_, (F.col(name).isNotNull() for name in parsed_fields))
    return has_any_field | is_json_object(F.col("msg_value").cast("string"))


def validate_fields() -> Column:
    """Return the first validation rule that an enriched ticket fails, or ``valid``."""
    return (
        F.when(_is_null_or_non_positive(F.col("ticket_id")), "bad_ticket_id")
        .when(_is_null_or_non_positive(F.col("client_id")), "bad_client_id")
        .when(F.col("created_at_ts").isNull(), "bad_created_at")
        .when(~has_known_priority(), "unknown_priority")
        .otherwise(VALID)
    )


def with_verdict(messages: DataFrame) -> DataFrame:
    """Parse and enrich the messages and add ``verdict``: the validation error, or ``valid``."""
    verdict = (
        F.when(_is_null_or_non_positive(F.octet_length("msg_value")), "empty_message")
        .when(~is_readable(), "not_json_object")
        .otherwise(validate_fields())
    )
    return enrich(parse(messages)).withColumn("verdict", verdict)


def _is_null_or_non_positive(column: Column) -> Column:
    return column.isNull() | (column < 1)
