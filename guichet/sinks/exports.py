"""Write a job's outputs concurrently, without letting one failure stop the others."""

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.errors import OutputError
from guichet.sources.files import FileFormat

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """A folder relative to a job's output base, and its file format."""

    folder: str
    format: FileFormat

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def below(self, base: str) -> str:
        return f"{base}/{self.folder}"

    def replace(self, rows: DataFrame, base: str) -> DataFrame:
        """Overwrite the output folder with `rows` and read the result back."""
        self.format.write(rows, self.below(base))
        return self.format.read(rows.sparkSession, self.below(base), rows.schema)


@dataclass(frozen=True)
class ExportResult:
    """The result of writing one output."""

    output: Output
    path: str
    rows: DataFrame
    error: Exception | None = None

    @property
    def written(self) -> bool:
        return self.error is None

    def read(self) -> DataFrame:
        """Read the output files back, raising `OutputError` if the write failed."""
        require_written([self])
        return self.output.format.read(
            self.rows.sparkSession, self.path, self.rows.schema
        )

    def __str__(self) -> str:
        if self.written:
            return f"written  {self.path}"
        reason = str(self.error).strip().partition("\n")[0]
        return f"FAILED   {self.path}: {reason}"


def export(rows: DataFrame, output: Output, base: str) -> ExportResult:
    """Overwrite one output. A failure is logged and returned, not raised."""
    path = output.below(base)
    try:
        output.format.write(rows, path)
    except Exception as error:
        logger.exception("Could not write %s", path)
        return ExportResult(output, path, rows, error)
    return ExportResult(output, path, rows)


def export_all(
    tables: Mapping[str, DataFrame], layout: Mapping[str, Output], base: str
) -> dict[str, ExportResult]:
    """Write each table to the output with the same key, running the Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        futures = {
            key: pool.submit(
                inheritable_thread_target(rows.sparkSession)(export),
                rows,
                layout[key],
                base,
            )
            for key, rows in tables.items()
        }
    return {key: future.result() for key, future in futures.items()}


def build_status_report(exports: Iterable[ExportResult]) -> DataFrame:
    """Return one row per output with its format, write status and current row count."""

    def build_status_row(result: ExportResult) -> DataFrame:
        written_df = result.read() if result.written else result.rows.limit(0)
        return written_df.agg(
            F.lit(result.output.name).alias("output_name"),
            F.lit(result.output.format.name).alias("file_format"),
            F.lit(result.written).alias("written"),
            F.count("*").alias("nb_rows"),
        )

    return reduce(DataFrame.unionByName, map(build_status_row, exports))


def require_written(exports: Iterable[ExportResult]) -> None:
    failed = [result for result in exports if not result.written]
    if failed:
        raise OutputError("\n".join(map(str, failed))) from failed[0].error
