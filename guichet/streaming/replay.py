"""Replay a recorded topic through a streaming job, simulating restarts and batch redelivery."""

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.offsets import Offsets, lookup_by_partition
from guichet.session import overridden, is_local_mode
from guichet.sources.logs import EARLIEST, FolderLog, StartingOffsets, get_offset_ranges
from guichet.storage import Workspace
from guichet.streaming.job import StreamJob, StreamSettings

_REPLAY_SETTINGS = {
    # Writing a checksum for each state file doubles the cost of a small batch, and replay
    # checkpoints are too short-lived for file corruption to be a concern.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Split even a batch of a few megabytes across several tasks, as when reading from a broker.
    "spark.sql.files.openCostInBytes": "1m",
}


def split_recording(recording: DataFrame, num_splits: int = 2) -> list[DataFrame]:
    """Split the recording into consecutive parts, each with an offset range from every partition."""
    offset_ranges = sorted(get_offset_ranges(recording).items())

    def get_split_offsets(split_index: int) -> Offsets:
        # Stagger the rounding so that partitions with fewer messages than splits are spread evenly.
        return {
            partition: offsets.start
            + (len(offsets) * split_index + stagger % num_splits) // num_splits
            for stagger, (partition, offsets) in enumerate(offset_ranges)
        }

    # Every split reads from every partition, so predicate pushdown would skip little data. Looking up
    # the boundaries keeps the per-row filter cost independent of the number of partitions.
    offset = F.col("msg_offset")
    bounds = (lookup_by_partition(get_split_offsets(i)) for i in range(num_splits + 1))
    return [
        recording.filter((offset >= start) & (offset < end))
        for start, end in pairwise(bounds)
    ]


@dataclass(frozen=True)
class ReplayHarness:
    """Runs a job against an initially empty temporary log, with a dedicated checkpoint."""

    job: StreamJob
    log: FolderLog
    settings: StreamSettings
    workspace: Workspace

    def catch_up(self) -> None:
        """Start the job, process all available messages, and stop it."""
        with overridden(self.log.spark, _REPLAY_SETTINGS):
            self.job.run(self.log, self.settings)

    def forget_last_batch(self) -> None:
        """Delete each query's last commit to simulate a crash between a batch's write and commit."""
        for commits_dir in self.workspace.glob("checkpoint/*/commits"):
            batch_ids = map(int, (self.workspace / commits_dir).glob("[0-9]*"))
            self.workspace.discard(f"{commits_dir}/{max(batch_ids)}")


@contextlib.contextmanager
def rehearsal(
    spark: SparkSession,
    job: StreamJob,
    start: StartingOffsets = EARLIEST,
    topic: str | None = None,
) -> Iterator[ReplayHarness]:
    """Yield a replay harness. Its log and checkpoint are deleted on exit; job outputs are kept."""
    # In local mode there is no benefit to having more state partitions than cores.
    num_partitions = (
        spark.sparkContext.defaultParallelism if is_local_mode(spark) else None
    )
    with Workspace(spark) as workspace:
        checkpoint = f"{workspace.path}/checkpoint"
        settings = StreamSettings(
            checkpoint, start, once=True, state_partitions=num_partitions
        )
        yield ReplayHarness(
            job, FolderLog(spark, f"{workspace.path}/log", topic), settings, workspace
        )


def replay(
    job: StreamJob,
    recording: DataFrame,
    redeliver: bool = False,
    start: StartingOffsets = EARLIEST,
    backlog: DataFrame | None = None,
) -> None:
    """Stream the recording through the job in two halves, restarting the job between them.

    With `redeliver`, the last batch before the restart is processed again. Unless `start` is
    `EARLIEST`, the job first runs on a log that is empty or contains only the `backlog`.
    """
    with rehearsal(recording.sparkSession, job, start) as harness:
        if backlog is not None:
            harness.log.forward(backlog, "backlog")
        if start != EARLIEST:
            harness.catch_up()
        first_half, second_half = split_recording(recording)
        harness.log.forward(first_half, "first-half")
        harness.catch_up()
        if redeliver:
            harness.forget_last_batch()
        harness.log.forward(second_half, "second-half")
        harness.catch_up()
