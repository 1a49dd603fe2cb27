"""Encoding, decoding and inspecting message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from guichet.schemas import TICKET_FIELDS

# The column in which the JSON parser stores the raw text of a record it could not fully parse.
CORRUPT_RECORD_COL = "_rejected_text"
PARSER_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COL}

_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NAME_OR_CONTENT_PATTERN = rf'("{_STRING_CONTENT_PATTERN}")(?=\s*:)|("){_STRING_CONTENT_PATTERN}(")|(?<=[1-9])\d++'


def message_text() -> Column:
    """Decode the message value as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def ticket_json() -> Column:
    """Serialise the ticket fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*TICKET_FIELDS), {"ignoreNullFields": "false"})


def is_json_object(text: Column) -> Column:
    """Check whether the text is a complete JSON object. Never returns null."""
    valid_result = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COL))
    return F.from_json(text, f"{CORRUPT_RECORD_COL} string", PARSER_OPTIONS).eqNullSafe(
        valid_result
    )


def extract_int_field(text: Column, field_name: str) -> Column:
    """Return the field's last occurrence if it is a 32-bit integer literal, otherwise null."""
    value = F.from_json(text, f"{field_name} variant")[field_name]
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_skeleton(text: Column) -> Column:
    """Empty all string values and truncate numbers to one significant digit.

    Field names, value types and any JSON syntax errors are preserved.
    """
    return F.regexp_replace(text, _NAME_OR_CONTENT_PATTERN, "$1$2$3")


def infer_field_types(skeleton: Column) -> Column:
    """Return (name, kind) per top-level field of a `json_skeleton`, keeping order and duplicates."""
    return F.transform(
        F.map_entries(F.from_json(skeleton, "map<string, string>")),
        lambda entry: F.struct(
            entry["key"].alias("name"), _infer_json_type(entry["value"]).alias("kind")
        ),
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )
