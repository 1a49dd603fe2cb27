"""The ``warc`` data source, which exposes a directory of WARC files as one row per record.

Paths may be on any file system that Arrow supports (local or mounted, HDFS, S3, GCS).

Read options are ``payloads`` (``false`` skips content blocks and leaves ``http_head`` and
``payload`` null), ``splitBytes`` (larger files are split across tasks) and ``partitionBytes``
(smaller files are packed into one partition). Writes are append-only and accept ``compression``
(``gzip`` or ``none``) and ``fileBytes``.

With ``pushFilters``, filters on the header columns are applied before a block is read. Spark 4.1
keeps just one set of pushed filters for each load of a Python source, and applies the latest to
every use of that DataFrame. Filter pushdown is therefore disabled by default. `read_warc` enables
it safely by pinning the pushed filters for each load.
"""

import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from gzip import BadGzipFile
from io import BufferedReader
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from guichet.llm.warc.records import (
    WarcError,
    compress,
    encode,
    read_records,
    split_http,
)
from guichet.llm.warc.splits import Split, SplitFile, plan_splits

# Headers exposed as top-level columns. All others are stored in ``other_headers``.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "file": pa.string(),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_FILTERABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}

_FILE_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 4 * 2**20
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 1024
_BUFFER_BYTES = 2**16
_GZIP_LEVEL = 3
_SPLIT_ERROR_HINT = (
    ". If payloads in it imitate records, raise splitBytes to the size of the file"
)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: str
) -> DataFrame:
    """Read the records matching `where`, pushing down header predicates to skip unneeded payloads.

    The result can safely be filtered further, self-joined and read multiple times.
    """
    register(spark)
    records = (
        spark.read.format("warc").options(**options, pushFilters="true").load(path)
    )
    # An always-true, nondeterministic predicate stops Spark pushing later filters into the scan.
    return records.where(where).where(F.spark_partition_id() >= 0)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session.

    Also makes `spark` the calling thread's active session, where Spark resolves Python sources.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", _FILE_BYTES))
        self.split_bytes = int(options.get("splitBytes", _FILE_BYTES))
        self.schema = pa.schema(_SCHEMA.field(name) for name in columns)
        has_block_columns = not {"http_head", "payload"}.isdisjoint(columns)
        self.reads_blocks = (
            has_block_columns and options.get("payloads", "true").lower() == "true"
        )
        self.filterable = (
            _FILTERABLE_COLUMNS
            if options.get("pushFilters", "").lower() == "true"
            else set()
        )
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [f for f in filters if _get_filter_column(f) in self.filterable]
        return [f for f in filters if _get_filter_column(f) not in self.filterable]

    def partitions(self) -> list[ds.InputPartition]:
        """Split the matching files and bin-pack the splits into partitions, largest first."""
        filesystem, root = _resolve_filesystem(self.path)
        file_infos = [filesystem.get_file_info(root)]
        if not file_infos[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            file_infos = [
                info for info in entries if info.is_file and _is_archive(info.base_name)
            ]
        file_filters = [f for f in self.filters if _get_filter_column(f) == "file"]
        splits = [
            split
            for info in file_infos
            if all(_evaluate_filter(f, {"file": info.path}) for f in file_filters)
            for split in plan_splits(info.path, info.size, self.split_bytes)
        ]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if group_bytes and group_bytes + split.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size + _OPEN_COST_BYTES
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self.path)
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._rows(filesystem, split):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, filesystem: fs.FileSystem, split: Split) -> Iterator[dict]:
        with filesystem.open_input_file(split.path) as file:
            try:
                yield from self._wanted_rows(SplitFile(file, split), split.path)
            except (WarcError, EOFError, BadGzipFile, zlib.error) as error:
                hint = _SPLIT_ERROR_HINT if split.size < file.size() else ""
                raise WarcError(f"{split.path}: {error}{hint}") from error

    def _wanted_rows(self, file: SplitFile, path: str) -> Iterator[dict]:
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        for headers, read_block in read_records(
            BufferedReader(file, _BUFFER_BYTES), file.size
        ):
            row = {
                column: headers.pop(header, None)
                for column, header in header_names.items()
            }
            length = int(headers.pop("content-length"))
            row.update(content_length=length, file=path, other_headers=headers)
            if all(_evaluate_filter(f, row) for f in self.filters):
                if self.reads_blocks:
                    row["payload"] = read_block()
                    if (row["content_type"] or "").startswith("application/http"):
                        row["http_head"], row["payload"] = split_http(row["payload"])
                yield row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writer that stages hidden files and, on commit, renames those of one attempt per task.

    Any column may be missing or null. The required type, id and date headers default to
    ``resource``, a new UUID and the job start time.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self.compresses = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.started = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        file_names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for record in (
                self._encode(row) for batch in iterator for row in batch.to_pylist()
            ):
                if remaining_bytes <= 0:
                    stack.close()
                    file_names.append(
                        f"{uuid.uuid4().hex}.warc{'.gz' if self.compresses else ''}"
                    )
                    stream = filesystem.open_output_stream(
                        f"{root}/_{file_names[-1]}", None, _BUFFER_BYTES
                    )
                    file, remaining_bytes = stack.enter_context(stream), self.file_bytes
                remaining_bytes -= file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_filesystem(self.path)
        for name in (name for message in messages if message for name in message.names):
            if filesystem.get_file_info(f"{root}/_{name}").is_file:
                filesystem.delete_file(f"{root}/_{name}")

    def _encode(self, row: dict) -> bytes:
        record_id = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.started,
        }
        row_headers = [
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        ]
        row_headers += row.get("other_headers") or []
        headers.update(
            (name, value) for name, value in row_headers if value is not None
        )
        block = row.get("payload") or b""
        if row.get("http_head"):
            block = b"%b\r\n\r\n%b" % (
                row["http_head"].encode("latin-1", "replace"),
                block,
            )
        record = encode(headers, block)
        return compress(record, _GZIP_LEVEL) if self.compresses else record


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if urlsplit(path).scheme else os.path.abspath(path)
    )


def _is_archive(name: str) -> bool:
    return (
        name.removesuffix(".gz").endswith((".warc", ".wat", ".wet"))
        and name[0] not in "._"
    )


def _get_filter_column(condition: ds.Filter) -> str:
    if isinstance(condition, ds.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
