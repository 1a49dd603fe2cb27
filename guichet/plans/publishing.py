"""Producers that publish tickets or plain text to a message log."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from guichet.errors import OutputError
from guichet.functions.payloads import ticket_json
from guichet.sources.logs import MessageLog


@dataclass(frozen=True)
class PublishResult:
    """Sent and unsent message counts, and the rows that exceeded the log's message size limit."""

    nb_sent: int
    nb_unsent: int
    unsent: DataFrame

    def save_unsent(self, output_base: str) -> str:
        """Write the unsent rows to a new directory and return its path."""
        path = f"{output_base}/unsent/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        self.unsent.write.parquet(path)
        return path

    def require_complete(self) -> None:
        if self.nb_unsent:
            raise OutputError(str(self))

    def __str__(self) -> str:
        return f"{self.nb_sent} messages sent, {self.nb_unsent} too large to send"


def publish_tickets(tickets: DataFrame, log: MessageLog) -> PublishResult:
    """Publish each row as one JSON message with all six ticket fields."""
    return _publish(tickets.withColumn("msg_value", ticket_json().cast("binary")), log)


def publish_texts(texts: DataFrame, log: MessageLog) -> PublishResult:
    """Publish each non-null ``value_text`` as one UTF-8 message."""
    text = F.col("value_text")
    return _publish(
        texts.filter(text.isNotNull()).withColumn("msg_value", text.cast("binary")), log
    )


def _publish(df: DataFrame, log: MessageLog) -> PublishResult:
    """Publish messages, skipping oversized ones that would fail the whole write on a broker."""
    max_bytes = log.max_message_bytes
    fits = (
        F.lit(True) if max_bytes is None else F.octet_length("msg_value") <= max_bytes
    )
    stats = Observation()
    observed = df.observe(
        stats, F.count_if(fits).alias("sent"), F.count_if(~fits).alias("unsent")
    )
    log.publish(observed.filter(fits).select("msg_value"))
    return PublishResult(
        stats.get["sent"], stats.get["unsent"], df.filter(~fits).drop("msg_value")
    )
