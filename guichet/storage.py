"""Utilities for small files and scratch folders on the cluster's shared file system."""

import atexit
import contextlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from typing import Any, Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from guichet.errors import SettingsError
from guichet.session import SHUFFLE_CLEANUP_CONF, overridden, is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate results. It must be set except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise SettingsError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="guichet-"))
    return sc.getCheckpointDir()


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop = spark._jvm.org.apache.hadoop
        self._handle = self._hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, relative to this folder."""
        prefix_length = len(self._qualified()) + 1
        statuses = self._files.globStatus((self / pattern)._handle) or []
        return [status.getPath().toString()[prefix_length:] for status in statuses]

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri = f"{self._qualified()}/"
        other_uri = f"{other._qualified()}/"
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        with contextlib.closing(self._files.open(self._handle)) as stream:
            return stream.readAllBytes().decode()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def create_json(self, value: Any) -> None:
        """Create a small JSON file atomically."""
        self._draft(value).rename(self)

    def save_json(self, value: Any) -> None:
        """Like `create_json`, but overwrite the file if it exists."""
        hadoop_fs = self._hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._draft(value)._handle, self._handle, options)

    def _draft(self, value: Any) -> "Location":
        tmp = (
            Location(self.spark, self._handle.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        with contextlib.closing(self._files.create(tmp._handle)) as stream:
            stream.write(json.dumps(value).encode())
        return tmp

    def _qualified(self) -> str:
        return self._files.makeQualified(self._handle).toString()


class NewFolder(Location):
    """An output folder that `remove` deletes only if it did not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._is_own = not self.exists()

    def remove(self) -> None:
        if self._is_own:
            self._files.delete(self._handle, True)


class Workspace(NewFolder):
    """A new scratch folder under the shared root.

    It is deleted when its ``with`` block or the enclosing `scratch_scope` exits. Without either,
    it is kept until the process exits, so lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_root(spark).rstrip('/')}/guichet-{uuid.uuid4().hex}"
        )
        atexit.register(self.remove)
        if scope := _scope.get():
            scope.callback(self.remove)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to this workspace and read them back. The result survives executor loss."""
        path = f"{self.path}/table-{uuid.uuid4().hex}"
        with overridden(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a single file from this workspace."""
        file = self / name
        if not file._qualified().startswith(f"{self._qualified()}/"):
            raise ValueError(f"{name} lies outside the workspace")
        self._files.delete(file._handle, False)

    def remove(self) -> None:
        """Delete the workspace. DataFrames materialized in it can no longer be read."""
        atexit.unregister(self.remove)
        with contextlib.suppress(Py4JError, ConnectionError):
            super().remove()


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables and folders this thread created inside the block.

    To use a result afterwards, write it out or materialize it in a `Workspace` created beforehand.
    """
    with contextlib.ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new `Workspace`."""
    return Workspace(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse by downstream steps, truncating its lineage."""
    return Workspace(rows.sparkSession).materialize(rows)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def require_apart(spark: SparkSession, source: str, destination: str) -> None:
    """Reject a destination that overlaps the source, as overwriting it would corrupt the input."""
    if Location(spark, source).overlaps(Location(spark, destination)):
        raise SettingsError(
            f"The destination {destination} overlaps the input {source}"
        )
