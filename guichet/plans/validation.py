"""Validate ticket messages and quarantine those that need manual review."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.operators.tickets import VALID, with_verdict
from guichet.schemas import ENRICHED_FIELDS, MESSAGE_ID, MESSAGE_SCHEMA, empty_table
from guichet.sources.files import PARQUET
from guichet.sources.logs import MessageLog

QUARANTINE = "quarantine"
_FOLDER = "checked"
_RAW_MESSAGE_COLUMNS = ("msg_key", "msg_value", "msg_ts")


@dataclass(frozen=True)
class ValidationResult:
    """The valid tickets and quarantined messages from a validation run."""

    valid: DataFrame
    quarantine: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, output_base: str) -> Self:
        schema = _validate_messages(empty_table(spark, MESSAGE_SCHEMA)).schema
        df = PARQUET.read(spark, f"{output_base}/{_FOLDER}", schema)
        return cls(
            df.filter(df.outcome == VALID).select(
                *MESSAGE_ID, "verdict", *ENRICHED_FIELDS
            ),
            df.filter(df.outcome == QUARANTINE).select(
                *MESSAGE_ID, "verdict", *_RAW_MESSAGE_COLUMNS
            ),
        )


def run_validation(log: MessageLog, output_base: str) -> ValidationResult:
    """Overwrite ``checked/outcome=valid`` and ``checked/outcome=quarantine`` under `output_base`.

    Valid tickets are stored enriched; other messages keep their raw bytes and verdict. A single
    write produces both partitions, so each message is read once and lands in exactly one.
    """
    path = f"{output_base}/{_FOLDER}"
    log.require_apart(path)
    writer = _validate_messages(log.snapshot()).write.partitionBy("outcome")
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    return ValidationResult.read(log.spark, output_base)


def _validate_messages(messages: DataFrame) -> DataFrame:
    is_valid = F.col("verdict") == VALID
    return with_verdict(messages).select(
        *MESSAGE_ID,
        "verdict",
        *(F.when(is_valid, F.col(name)).alias(name) for name in ENRICHED_FIELDS),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in _RAW_MESSAGE_COLUMNS),
        F.when(is_valid, VALID).otherwise(QUARANTINE).alias("outcome"),
    )
