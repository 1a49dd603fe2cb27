"""Message logs backed by a Kafka topic or a folder of Parquet files.

Both return rows matching `MESSAGE_SCHEMA`, so every job runs unchanged on either backend.
"""

import contextlib
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.errors import DataLossError
from guichet.functions.offsets import (
    Offsets,
    at_or_after,
    before,
    lookup_by_partition,
    in_offset_ranges,
)
from guichet.schemas import MESSAGE_ID, MESSAGE_SCHEMA, TICKET_TOPIC, empty_table
from guichet.storage import Location, require_apart

EARLIEST = "earliest"
LATEST = "latest"
# With explicit offsets, unlisted partitions start at their earliest message.
StartingOffsets = Literal["earliest", "latest"] | Offsets
BATCH_MESSAGES = 500_000_000

_LOG_FILE_OPTIONS = {
    # Offsets, timestamps and values have high cardinality, so dictionary encoding is wasted work.
    "parquet.enable.dictionary": False,
    "parquet.enable.dictionary#topic": True,
    # Small row groups let Spark split one file across several tasks.
    "parquet.block.row.count.limit": 10_000,
    "parquet.page.row.count.limit": 2_000,
}
# Approximate on-disk size of one message.
_STORED_MESSAGE_BYTES = 50
_INITIAL_OFFSETS_FILE = "first_start.json"


def get_offset_ranges(messages: DataFrame) -> dict[int, range]:
    """Return the offset range covered by the messages in each partition."""
    bounds = messages.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    return {
        partition: range(first, last + 1) for partition, first, last in bounds.collect()
    }


def get_end_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the next offset to read in each partition after consuming these messages."""
    return {
        partition: offsets.stop
        for partition, offsets in get_offset_ranges(messages).items()
    }


def require_no_data_loss(messages: DataFrame, positions: Offsets) -> None:
    """Raise `DataLossError` if a consumer position precedes the earliest retained offset."""
    lost_ranges = {
        partition: range(positions[partition], retained.start)
        for partition, retained in get_offset_ranges(messages).items()
        if positions.get(partition, retained.start) < retained.start
    }
    if lost_ranges:
        raise DataLossError(lost_ranges)


class MessageLog(ABC):
    """An append-only, partitioned log of messages."""

    spark: SparkSession
    topic: str | None
    max_message_bytes: int | None

    @abstractmethod
    def snapshot(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset.

        Each Spark action re-reads a live log. Materialize the snapshot before deriving several
        outputs from it.
        """

    @abstractmethod
    def between(self, start: Offsets, end: Offsets) -> DataFrame:
        """Read from `start` (inclusive) to `end` (exclusive). A missing offset means unbounded."""

    @abstractmethod
    def within(self, ranges: Mapping[int, range]) -> DataFrame:
        """Read the messages in the given offset ranges. Unlisted partitions are not read."""

    @abstractmethod
    def stream(
        self,
        start: StartingOffsets,
        checkpoint: str,
        fail_on_data_loss: bool = True,
        batch_size: int = BATCH_MESSAGES,
    ) -> DataFrame:
        """Stream messages, splitting any backlog into micro-batches of about `batch_size` rows.

        `start` is ignored once `checkpoint` contains saved offsets.
        """

    def check_resumable(self, checkpoint: str, output: str) -> None:
        """Raise `DataLossError` if messages expired before this output consumed them.

        The Kafka connector performs this check itself.
        """

    def save_position(self, checkpoint: str, output: str) -> None:
        """Save an output's current offsets if `check_resumable` could not recover them later."""

    @abstractmethod
    def publish(self, df: DataFrame) -> None:
        """Append each ``msg_value`` as a new message without a key."""

    @abstractmethod
    def forward(self, messages: DataFrame, delivery_id: str) -> None:
        """Copy messages from another log, routing each by its ``topic`` column.

        Key, value, source partition and source offset are preserved. `delivery_id` is an
        idempotency key for the set of messages, so backends that support it can skip retries.
        """

    def require_apart(self, destination: str) -> None:
        """Reject an output folder if overwriting it would corrupt the log."""

    def _from_first_start(
        self,
        messages: DataFrame,
        checkpoint: str,
        resolve_offsets: Callable[[], Offsets],
    ) -> DataFrame:
        """Filter out messages before the starting offsets saved by the stream's first run.

        Resolving the offsets again would drop messages from a batch replayed after a restart.
        """
        offsets_file = Location(self.spark, checkpoint) / _INITIAL_OFFSETS_FILE
        if not offsets_file.exists():
            offsets_file.create_json(list(resolve_offsets().items()))
        return messages.filter(at_or_after(dict(offsets_file.read_json())))


@dataclass(frozen=True)
class KafkaLog(MessageLog):
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath.

    The connector needs an offset for every partition in order to seek, so bounded reads fetch the
    partition count from the broker unless `partitions` is set.
    `options` are passed through to the connector for security settings and tuning.
    """

    spark: SparkSession
    bootstrap_servers: str
    topic: str = TICKET_TOPIC
    partitions: int | None = None
    max_message_bytes: int | None = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    # Split large Kafka partitions across several tasks.
    MESSAGES_PER_TASK: ClassVar[int] = 1_000_000

    def snapshot(self):
        return self.between({}, {})

    def between(self, start, end):
        messages = self._load(
            self.spark.read,
            startingOffsets=self._seek(start, EARLIEST),
            endingOffsets=self._seek(end, LATEST),
        )
        return messages.filter(at_or_after(start) & before(end))

    def within(self, ranges):
        if not ranges:
            return empty_table(self.spark, MESSAGE_SCHEMA)
        bounds = {
            "assign": list(ranges),
            "startingOffsets": {
                partition: offsets.start for partition, offsets in ranges.items()
            },
            "endingOffsets": {
                partition: offsets.stop for partition, offsets in ranges.items()
            },
        }
        read_options = {
            name: json.dumps({self.topic: value}) for name, value in bounds.items()
        }
        return self._load(self.spark.read, **read_options)

    def stream(
        self, start, checkpoint, fail_on_data_loss=True, batch_size=BATCH_MESSAGES
    ):
        is_symbolic = isinstance(start, str)
        messages = self._load(
            self.spark.readStream,
            startingOffsets=start if is_symbolic else self._seek(start, EARLIEST),
            failOnDataLoss=fail_on_data_loss,
            maxOffsetsPerTrigger=batch_size,
        )
        return self._from_first_start(
            messages, checkpoint, lambda: {} if is_symbolic else start
        )

    def publish(self, df):
        self._send(
            df.select(F.lit(self.topic).alias("topic"), df.msg_value.alias("value"))
        )

    def forward(self, messages, delivery_id):
        """Forward with at-least-once delivery. Source position headers allow deduplication."""
        source = {
            "source_partition": messages.msg_partition,
            "source_offset": messages.msg_offset,
        }
        encoded = {
            name: column.cast("string").cast("binary")
            for name, column in source.items()
        }
        headers = [
            F.struct(F.lit(name).alias("key"), value.alias("value"))
            for name, value in encoded.items()
        ]
        self._send(
            messages.select(
                "topic",
                messages.msg_key.alias("key"),
                messages.msg_value.alias("value"),
                F.array(*headers).alias("headers"),
            )
        )

    def _seek(self, offsets: Offsets, default: str) -> str:
        if not offsets:
            return default
        # The connector's sentinel values for a partition's earliest and latest offsets.
        default_offset = {EARLIEST: -2, LATEST: -1}[default]
        partition_ids = range(self.partitions or self._count_partitions())
        return json.dumps(
            {self.topic: {p: offsets.get(p, default_offset) for p in partition_ids}}
        )

    def _count_partitions(self) -> int:
        with contextlib.closing(self._admin_client()) as admin:
            topics = admin.describeTopics([self.topic]).allTopicNames().get()
            return len(topics[self.topic].partitions())

    def _admin_client(self):
        """Create a Kafka AdminClient, which ships with the connector and takes the same config."""
        client_config = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
            if key.startswith("kafka.")
        }
        return self.spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            client_config
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _load(self, reader, **read_options) -> DataFrame:
        if "assign" not in read_options:
            read_options["subscribe"] = self.topic
        records = (
            reader.format("kafka")
            .options(maxRecordsPerPartition=self.MESSAGES_PER_TASK)
            .options(**{**read_options, **self._connection()})
            .load()
        )
        return records.select(
            "offset", "partition", "topic", "key", "value", "timestamp", "timestampType"
        ).toDF(*MESSAGE_SCHEMA.names)

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self._connection()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderLog(MessageLog):
    """A Parquet-backed log, for recorded topics and for running without a broker.

    If `topic` is unset, it reads all topics and publishes to the ticket topic. A single file can
    be read as a snapshot; streams and writes require a folder, with one writer at a time.
    """

    spark: SparkSession
    path: str
    topic: str | None = None
    max_message_bytes: int | None = None

    def snapshot(self):
        return self._load(self.spark.read)

    def between(self, start, end):
        return self.snapshot().filter(at_or_after(start) & before(end))

    def within(self, ranges):
        return self.snapshot().filter(in_offset_ranges(ranges))

    def stream(
        self, start, checkpoint, fail_on_data_loss=True, batch_size=BATCH_MESSAGES
    ):
        Location(self.spark, self.path).make_folder()
        reader = self.spark.readStream.options(
            ignoreMissingFiles=not fail_on_data_loss,
            maxBytesPerTrigger=batch_size * _STORED_MESSAGE_BYTES,
        )
        messages = self._load(reader)
        return self._from_first_start(
            messages, checkpoint, lambda: self._offsets_of(start)
        )

    def check_resumable(self, checkpoint, output):
        """Check for data loss, fully scanning only partitions missing their last consumed message.

        If that message is retained, no later one has expired. Parquet statistics locate it cheaply.
        """
        if positions := self._position(checkpoint, output):
            last_read = {
                p: range(offset - 1, offset) for p, offset in positions.items()
            }
            unverified = (
                positions.keys() - get_offset_ranges(self.within(last_read)).keys()
            )
            messages = self.snapshot().filter(F.col("msg_partition").isin(unverified))
            require_no_data_loss(messages, positions)

    def save_position(self, checkpoint, output):
        self._position(checkpoint, output)

    def publish(self, df):
        """Append messages to one log partition per task, so assigning offsets needs no shuffle."""
        ends = (
            get_end_offsets(self.snapshot())
            if Location(self.spark, self.path).exists()
            else {}
        )
        # The lower 33 bits of the ID hold the row index within the Spark partition.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        messages = df.withColumns(
            {
                "msg_partition": F.spark_partition_id(),
                "topic": F.lit(self.topic or TICKET_TOPIC),
                "msg_key": F.lit(None).cast("binary"),
                "msg_ts": F.current_timestamp(),
                "msg_ts_type": F.lit(0),
            }
        ).withColumn("msg_offset", F.zeroifnull(lookup_by_partition(ends)) + row_index)
        self._store(messages, f"published-{uuid.uuid4().hex}")

    def forward(self, messages, delivery_id):
        """Write messages with their original partition and offset, sorted for data skipping."""
        self._store(messages.sortWithinPartitions(*MESSAGE_ID), delivery_id)

    def require_apart(self, destination):
        require_apart(self.spark, self.path, destination)

    def _store(self, messages: DataFrame, delivery_id: str) -> None:
        """Write messages atomically, unless `delivery_id` has already been committed."""
        log_dir = Location(self.spark, self.path)
        target_dir = log_dir / delivery_id
        if target_dir.exists():
            return
        staging_dir = log_dir / f"_{uuid.uuid4().hex}"
        writer = messages.select(*MESSAGE_SCHEMA.names).write
        writer.options(**_LOG_FILE_OPTIONS).parquet(staging_dir.path)
        staging_dir.rename(target_dir)

    def _position(self, checkpoint: str, output: str) -> Offsets:
        """Return an output's initial offsets, updated with the offsets it has reached since.

        A checkpoint lists the files a stream has consumed, but not their offsets, so the offsets
        are looked up and saved while the files still exist.
        """
        root = Location(self.spark, checkpoint)
        offsets_file = root / f"{output}_position.json"
        source_log = root / output / "sources/0"
        saved_batch_id, offsets = -1, (root / _INITIAL_OFFSETS_FILE).read_json()
        if offsets_file.exists():
            saved_batch_id, offsets = offsets_file.read_json()
        log_files = [
            f
            for f in source_log.glob("[0-9]*")
            if int(f.split(".")[0]) > saved_batch_id
        ]
        lines = (
            line
            for f in log_files
            for line in (source_log / f).read_text().splitlines()[1:]
        )
        entries = [e for e in map(json.loads, lines) if e["batchId"] > saved_batch_id]
        paths = [unquote(e["path"]) for e in entries]
        offsets = dict(offsets)
        if retained := [path for path in paths if Location(self.spark, path).exists()]:
            offsets |= get_end_offsets(
                self._load(self.spark.read, *retained).filter(at_or_after(offsets))
            )
            offsets_file.save_json(
                [max(e["batchId"] for e in entries), list(offsets.items())]
            )
        return offsets

    def _load(self, reader, *files: str) -> DataFrame:
        reader = reader.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        messages = reader.parquet(*files or [str(self.path)])
        return (
            messages
            if self.topic is None
            else messages.filter(F.col("topic") == self.topic)
        )

    def _offsets_of(self, start: StartingOffsets) -> Offsets:
        if start == LATEST:
            return get_end_offsets(self.snapshot())
        return {} if start == EARLIEST else start
