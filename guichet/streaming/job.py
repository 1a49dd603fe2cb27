"""Base class, settings and lifecycle management for streaming jobs."""

import contextlib
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from guichet.session import TIMESTAMP_PUSHDOWN_CONF, overridden
from guichet.sources.logs import BATCH_MESSAGES, LATEST, MessageLog, StartingOffsets

_SAVE_EVERY_SECONDS = 10


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    checkpoint: the checkpoint location, on shared storage.
    start: the starting offsets for the first run; restarts resume from the checkpoint.
    once: process the currently available messages and stop, for scheduled runs.
    interval: the trigger interval, such as ``"1 minute"``; by default batches run back to back.
    state_partitions: the number of state store partitions. Cannot change after the first run.
    """

    checkpoint: str
    start: StartingOffsets = LATEST
    once: bool = False
    interval: str | None = None
    state_partitions: int | None = None

    def launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query for one output, with its own checkpoint location."""
        if self.once:
            writer.trigger(availableNow=True)
        elif self.interval:
            writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", f"{self.checkpoint}/{name}").start()


@dataclass(frozen=True)
class RunningJob:
    """A started job's streaming queries and the callback that periodically saves their offsets."""

    queries: Sequence[StreamingQuery]
    save_positions: Callable[[], None] = lambda: None

    def wait(self, stop_event: Event | None = None) -> None:
        """Block until all queries end or `stop_event` is set. On failure, stop all and re-raise."""
        try:
            running, saved_at = list(self.queries), time.monotonic()
            while running and not (stop_event and stop_event.is_set()):
                running = [query for query in running if not query.awaitTermination(1)]
                if time.monotonic() - saved_at > _SAVE_EVERY_SECONDS:
                    self.save_positions()
                    saved_at = time.monotonic()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()
        self.save_positions()


class StreamJob(ABC):
    """Base class for jobs that transform a message log into one or more streaming outputs.

    If `fail_on_data_loss` is set, resuming fails when unread messages have expired from the log.
    """

    fail_on_data_loss = True
    batch_messages = BATCH_MESSAGES
    spark_settings: Mapping[str, str] = {}

    @abstractmethod
    def outputs(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by output name. The names are part of the checkpoint paths."""

    def start_position(
        self, log: MessageLog, settings: StreamSettings
    ) -> StartingOffsets:
        return settings.start

    def start(self, log: MessageLog, settings: StreamSettings) -> RunningJob:
        """Start a query for each output. If one fails to start, stop those already started."""
        offsets = self.start_position(log, settings)
        checkpoint = settings.checkpoint
        messages = log.stream(
            offsets, checkpoint, self.fail_on_data_loss, self.batch_messages
        )
        writers = self.outputs(messages)
        tracked_outputs = list(writers) if self.fail_on_data_loss else []
        for name in tracked_outputs:
            log.check_resumable(checkpoint, name)

        def save_positions() -> None:
            for name in tracked_outputs:
                log.save_position(checkpoint, name)

        overrides = {**TIMESTAMP_PUSHDOWN_CONF, **self.spark_settings}
        if settings.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
        with overridden(log.spark, overrides), contextlib.ExitStack() as on_failure:
            queries = []
            for name, writer in writers.items():
                queries.append(settings.launch(name, writer))
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return RunningJob(queries, save_positions)

    def run(self, log: MessageLog, settings: StreamSettings) -> None:
        """Start the job and block until it terminates or any of its queries fails."""
        self.start(log, settings).wait()
