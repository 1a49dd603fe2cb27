"""Compact the small files that ingestion leaves in an archive into fewer, larger files."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.errors import MissingInputError, OutputError, SettingsError
from guichet.operators.joins import Lookup
from guichet.sinks.archive import DAY_COLUMN, DailyArchive
from guichet.storage import (
    Location,
    NewFolder,
    materialize,
    require_apart,
    scratch_scope,
)

MAX_FILE_ROWS = 1_000_000


def compact_archive(
    archive: DailyArchive,
    destination: str,
    max_rows: int = MAX_FILE_ROWS,
    report: Callable[[DataFrame], None] = lambda days: None,
) -> DailyArchive:
    """Compact each daily partition into the fewest files of at most `max_rows` rows.

    If the archive is already compact, it is returned and nothing is written. Otherwise it is left
    unchanged, and a new archive at `destination` is returned. The output is staged and renamed into
    place only after each day's row count is verified, so an interrupted run is safe to retry.
    Tickets that arrive after the run starts are not copied.

    On success, `report` is called with each day's ``nb_files_before`` and ``nb_files_after``, so
    the caller need not scan both archives. That DataFrame is valid only during the callback.
    """
    spark = archive.spark
    target = Location(archive.spark, destination)
    if max_rows < 1:
        raise SettingsError("A file must be allowed at least one row")
    if not Location(spark, archive.path).exists():
        raise MissingInputError(f"There is no archive at {archive.path}")
    with scratch_scope():
        tickets = archive.read()
        files = materialize(list_data_files(tickets))
        if _is_compact(files, max_rows):
            report(_reconcile_by_day(files, files).drop("missing"))
            return archive
        require_apart(spark, archive.path, destination)
        if target.exists():
            raise SettingsError(f"{destination} already exists; name a new folder")
        staging_dir = NewFolder(
            spark, f"{destination.rstrip('/')}.draft-{uuid.uuid4().hex}"
        )
        try:
            writer = _in_full_files(tickets, files, max_rows).write.partitionBy(
                DAY_COLUMN
            )
            writer.option("maxRecordsPerFile", max_rows).parquet(staging_dir.path)
            new_files = list_data_files(DailyArchive(spark, staging_dir.path).read())
            daily_stats = materialize(_reconcile_by_day(files, new_files))
            _require_matching_row_counts(daily_stats)
            staging_dir.rename(target)
        finally:
            staging_dir.remove()
        report(daily_stats.drop("missing"))
    return DailyArchive(spark, destination)


def list_data_files(tickets: DataFrame) -> DataFrame:
    """Return the day, ``file`` and ``nb_rows`` of each non-empty data file in an archive."""
    file_path = F.col("_metadata.file_path").alias("file")
    return tickets.groupBy(DAY_COLUMN, file_path).agg(F.count("*").alias("nb_rows"))


def _is_compact(files: DataFrame, max_rows: int) -> bool:
    has_excess_files = (F.count("*") - 1) * max_rows >= F.sum("nb_rows")
    needs_compaction = has_excess_files | (F.max("nb_rows") > max_rows)
    return (
        files.groupBy(DAY_COLUMN)
        .agg(needs_compaction.alias("untidy"))
        .filter("untidy")
        .isEmpty()
    )


def _in_full_files(tickets: DataFrame, files: DataFrame, max_rows: int) -> DataFrame:
    """Repartition each day into chunks of `max_rows` rows to spread large days across tasks.

    A row's index within its day is derived from its index in its file, which avoids sorting rows.
    """
    day_window = Window.partitionBy(DAY_COLUMN).orderBy("file")
    rows_before = F.sum("nb_rows").over(day_window) - F.col("nb_rows")
    file_offsets = Lookup(
        files.select("file", rows_before.alias("rows_before")), ["file"]
    )
    indexed = tickets.select(
        "*", F.col("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    chunk_id = F.expr(f"(rows_before + row_index) div {max_rows}").alias("lot")
    chunked = file_offsets.attach_to(indexed).select(*tickets.columns, chunk_id)
    return chunked.repartition(DAY_COLUMN, "lot").drop("lot")


def _reconcile_by_day(source_files: DataFrame, target_files: DataFrame) -> DataFrame:
    """Compare two `list_data_files` results by day: file counts and ``missing`` target rows."""
    nb_rows = F.col("nb_rows")
    signed_counts = source_files.unionByName(
        target_files.withColumn("nb_rows", -nb_rows)
    )
    return signed_counts.groupBy(DAY_COLUMN).agg(
        F.count_if(nb_rows > 0).alias("nb_files_before"),
        F.count_if(nb_rows < 0).alias("nb_files_after"),
        F.sum(nb_rows).alias("missing"),
    )


def _require_matching_row_counts(days: DataFrame) -> None:
    if mismatch := days.filter("missing != 0").first():
        raise OutputError(
            f"The compacted day {mismatch[0]} is off by {abs(mismatch.missing)} rows"
        )
