"""Parquet tables written idempotently in numbered batches.

Each batch has its own folder and is committed once its marker file exists. A retry overwrites a
partially written batch and leaves a committed one unchanged, so rows are never duplicated.

A marker lists the folders that make up the table as of its batch. Whenever `merge_every` folders
cover the same number of batches, they are compacted into one. Both the number of folders per read
and the number of rewrites per row therefore grow logarithmically with the number of batches.
"""

import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guichet.errors import SettingsError
from guichet.schemas import empty_table
from guichet.session import TIMESTAMP_PUSHDOWN_CONF, get_streaming_query_id, overridden
from guichet.storage import Location, NewFolder

_MARKER = "_complete.json"
_PREFIX = "batch-"
# Small pages allow fine-grained page skipping when scanning sorted files.
_SMALL_PAGES = {"parquet.page.row.count.limit": 1000}

# Maps each of a table's folders, oldest first, to the number of batches it covers.
BatchFolders = dict[str, int]


class BatchTable:
    """Base class that manages batch folders and commit markers for the three table types.

    Files are sorted by the `sorted_by` columns, so filters on them benefit from data skipping.

    A superseded folder is retained for the `grace` period to protect in-flight reads, then deleted
    by the writer that created it. Folders from earlier runs are not deleted.
    """

    merge_every = 16
    grace = timedelta(minutes=10)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sorted_by = list(sorted_by)
        self._made: dict[str, NewFolder] = {}
        self._superseded_at: dict[str, float] = {}

    def write(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Write a batch, committing `metadata` (small JSON values) atomically with its rows."""
        marker = self._marker(batch_id)
        query_id = get_streaming_query_id(self.spark)
        if not marker.exists():
            previous_folders = self.live_folders(before=batch_id)
            name = f"{_PREFIX}{batch_id}"
            self._store(df, name)
            live_folders = {**self._carried_over(previous_folders, batch_id), name: 1}
            marker.create_json(
                {"stream": query_id, "notes": metadata, "live": live_folders}
            )
            # Keep the previous version's folders, since a retry of this batch reads them.
            self._remove_superseded(needed=previous_folders | live_folders)
        elif marker.read_json()["stream"] == query_id:
            # Force evaluation: a streaming query commits its state only if the rows are computed.
            df.write.format("noop").mode("overwrite").save()
        else:
            raise SettingsError(
                f"Another job wrote batch {batch_id} of {self.folder.path}; "
                "a job with a new checkpoint needs a new output folder"
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of its latest batch, or the latest with an id below `before`."""
        return self._read_folders(list(self.live_folders(before)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a recent batch."""
        return self._read_folders([f"{_PREFIX}{batch_id}"])

    def batches(self) -> list[int]:
        """Return the sorted ids of committed batches whose folders still exist."""
        markers = self.folder.glob(f"{_PREFIX}*/{_MARKER}")
        return sorted(
            int(path.partition("/")[0].removeprefix(_PREFIX)) for path in markers
        )

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, or the latest below `before`."""
        if before is not None and self._marker(before - 1).exists():
            return before - 1
        return max(
            (n for n in self.batches() if before is None or n < before), default=None
        )

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the metadata committed with `last_batch`."""
        return self._recorded("notes", before)

    def live_folders(self, before: int | None = None) -> BatchFolders:
        return self._recorded("live", before)

    def _recorded(self, field: str, before: int | None) -> dict:
        last_batch_id = self.last_batch(before)
        return (
            {}
            if last_batch_id is None
            else self._marker(last_batch_id).read_json()[field]
        )

    def _carried_over(self, folders: BatchFolders, batch_id: int) -> BatchFolders:
        """Return the folders holding earlier batches, compacting any full tiers.

        Each digit of the batch count in base `merge_every` is the number of folders in one tier.
        """
        num_retained = _digit_sum(sum(folders.values()), self.merge_every) - 1
        retained = list(folders)[:num_retained]
        to_compact = list(folders)[num_retained:]
        if len(to_compact) < 2:
            return folders
        df = self._merged(self._read_folders(to_compact))
        name = f"merged-{batch_id}"
        sort_keys = self.sorted_by
        self._store(
            df.repartitionByRange(*sort_keys) if sort_keys else df.hint("rebalance"),
            name,
        )
        return {folder: folders[folder] for folder in retained} | {
            name: sum(map(folders.get, to_compact))
        }

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _store(self, df: DataFrame, name: str) -> None:
        folder = self._made.setdefault(
            name, NewFolder(self.spark, f"{self.folder.path}/{name}")
        )
        df = df.select(*self.schema.names)
        writer = df.write
        if self.sorted_by:
            writer = df.sortWithinPartitions(*self.sorted_by).write.options(
                **_SMALL_PAGES
            )
        with overridden(df.sparkSession, TIMESTAMP_PUSHDOWN_CONF):
            writer.mode("overwrite").parquet(folder.path)

    def _remove_superseded(self, needed: BatchFolders) -> None:
        now = time.monotonic()
        for name in self._made.keys() - needed.keys():
            if (
                now - self._superseded_at.setdefault(name, now)
                >= self.grace.total_seconds()
            ):
                self._made.pop(name).remove()
                del self._superseded_at[name]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return empty_table(self.spark, self.schema)
        paths = (f"{self.folder.path}/{name}" for name in names)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _marker(self, batch_id: int) -> Location:
        return self.folder / f"{_PREFIX}{batch_id}/{_MARKER}"


class AppendTable(BatchTable):
    """A table where each batch appends rows."""


class SnapshotTable(BatchTable):
    """A table where each batch atomically replaces all rows."""

    def _carried_over(self, folders, batch_id):
        return {}


class UpsertTable(BatchTable):
    """A table where each batch upserts rows by key, with null-safe key matching.

    Uses merge-on-read: a batch stores only its own rows, and reads take the latest row per key.
    """

    _VERSION = "batch_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, sorted_by)
        self.columns = list(self.schema.names)
        self.schema = StructType(list(self.schema)).add(self._VERSION, "long")
        self.key = list(key)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes`, which must contain at most one row per key."""
        self.write(
            changes.withColumn(self._VERSION, F.lit(batch_id).cast("long")), batch_id
        )

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key.

        `narrow` filters rows at the file scan, before deduplication. If it keeps one version of a
        row, it must therefore keep all later versions.
        """
        versions = super().read(before)
        return self._merged(narrow(versions) if narrow else versions).select(
            *self.columns
        )

    def _merged(self, df):
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_values = [
            F.max_by(name, self._VERSION).alias(name) for name in value_columns
        ]
        return df.groupBy(*self.key).agg(*latest_values)


def _digit_sum(number: int, base: int) -> int:
    return number and number % base + _digit_sum(number // base, base)
