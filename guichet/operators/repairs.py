"""Lenient reparsing of messages that failed validation.

Repairs use only data from the message itself; missing values are never imputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import parse_iso_timestamp, format_iso_timestamp
from guichet.operators.tickets import validate_fields, with_created_time
from guichet.schemas import MESSAGE_ID, TICKET_FIELDS

# Map alternative priority labels used by producers to their canonical values.
_PRIORITY_SYNONYMS = {"élevée": "haute"}

_DAY_FIRST_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_EPOCH_SECONDS_PATTERN = r"\A\d{10}\z"
_INTEGER_PATTERN = r"\A\d+(?=(\.0+)?\z)"


def repair(quarantined: DataFrame) -> DataFrame:
    """Return a best-effort repaired ticket and a ``new_verdict`` for each quarantined message.

    Handles field names in the wrong case, a single ticket wrapped in an array, IDs written as
    strings or with a zero fractional part, day-first and epoch timestamps, and padded, capitalised
    or synonymous priorities. A missing client ID falls back to the message key.
    """
    raw_time = F.col("created_at")
    normalized_time = F.col("respelled")
    return (
        quarantined.withColumn(
            "members", _parse_json_entries(F.col("msg_value").cast("string"))
        )
        .withColumns({name: _get_json_field(name) for name in TICKET_FIELDS})
        .withColumn("respelled", _normalize_timestamp(F.trim(raw_time)))
        .select(
            *MESSAGE_ID,
            "verdict",
            _parse_id("ticket_id").alias("ticket_id"),
            F.coalesce(_parse_id("client_id"), _parse_id("msg_key")).alias("client_id"),
            F.when(parse_iso_timestamp(normalized_time).isNull(), raw_time)
            .otherwise(normalized_time)
            .alias("created_at"),
            "demande",
            "type_demande",
            F.lower(F.trim("priorite")).alias("priorite"),
        )
        .replace(_PRIORITY_SYNONYMS, subset="priorite")
        .transform(with_created_time)
        .withColumn("new_verdict", validate_fields())
        .drop("created_at_ts")
    )


def _parse_json_entries(text: Column) -> Column:
    parsed_array = F.from_json(text, "array<map<string, string>>")
    single_object = F.when(F.array_size(parsed_array) == 1, parsed_array[0])
    return F.map_entries(
        F.coalesce(F.from_json(text, "map<string, string>"), single_object)
    )


def _get_json_field(name: str) -> Column:
    matches = F.filter("members", lambda entry: F.lower(entry["key"]) == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def _parse_id(column: str) -> Column:
    """Parse a positive integer ID. The sentinel values 0 and -1 become null."""
    digits = F.regexp_substr(
        F.trim(F.col(column).cast("string")), F.lit(_INTEGER_PATTERN)
    )
    return F.nullifzero(digits.try_cast("int"))


def _normalize_timestamp(text: Column) -> Column:
    from_epoch = format_iso_timestamp(F.timestamp_seconds(text.try_cast("long")))
    from_day_first = F.regexp_replace(text, _DAY_FIRST_TIME_PATTERN, "$3-$2-$1T$4:00")
    return F.when(text.rlike(_EPOCH_SECONDS_PATTERN), from_epoch).otherwise(
        from_day_first
    )
