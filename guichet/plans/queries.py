"""Named queries that run a batch job on a `Dataset` and return its output.

These are trial runs: outputs are written to scratch folders and a scratch database, then read
back as the query result.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guichet.functions.payloads import message_text
from guichet.operators.counts import count_by, count_by_day, combine_counts
from guichet.operators.joins import Lookup
from guichet.operators.repairs import repair
from guichet.operators.tickets import parse
from guichet.plans import backfills, merges, reanalysis
from guichet.plans.chain import run_pipeline, union_reports
from guichet.plans.compaction import compact_archive
from guichet.plans.export import run_export
from guichet.plans.publishing import publish_tickets
from guichet.plans.refresh import DailyCounts
from guichet.plans.retention import apply_retention
from guichet.plans.validation import run_validation
from guichet.schemas import MESSAGE_ID, TICKET_FIELDS, TICKET_TOPIC
from guichet.sinks.archive import DAY_COLUMN, DailyArchive
from guichet.sinks.exports import Output, export_all, build_status_report
from guichet.sources.dataset import Dataset
from guichet.sources.files import JSON_LINES, JSON_LINES_WITH_NULLS
from guichet.sources.logs import FolderLog
from guichet.storage import Workspace, materialize, create_scratch_folder
from guichet.streaming.replay import split_recording


def batch_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic and return the rows of all five reports plus the total ticket count."""
    exports = run_export(
        Dataset(spark, data_dir).ticket_log(), create_scratch_folder(spark)
    )
    outputs = {export.output.name: export.read() for export in exports.values()}
    tickets_key = exports["tickets"].output.name
    outputs[tickets_key] = count_by(outputs[tickets_key]).select(
        F.lit(None).alias("all"), "nb_tickets"
    )
    return union_reports(outputs, "output_name")


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic and return each output's format, write status and row count."""
    exports = run_export(
        Dataset(spark, data_dir).ticket_log(), create_scratch_folder(spark)
    )
    return build_status_report(exports.values())


def reanalysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-analyse the archive and return each report's rows, numbered in file order."""
    archive_path = Dataset(spark, data_dir).path("ticket_archive")
    exports = reanalysis.run_reanalysis(
        spark, archive_path, create_scratch_folder(spark)
    )
    # Each file split is read by a single task, so the id follows line order within a split.
    split = F.struct("_metadata.file_name", "_metadata.file_block_start")
    order_columns = {"split": split, "line": F.monotonically_increasing_id()}
    reports = {
        export.output.name: export.read().withColumns(order_columns)
        for export in exports.values()
    }
    lines = union_reports(reports, "output_name")

    keys = ["output_name", "split"]
    line_count = F.col("count")
    lines_before = (
        F.sum(line_count).over(Window.partitionBy("output_name").orderBy("split"))
        - line_count
    )
    splits = lines.groupBy(keys).count().withColumn("lines_before", lines_before)
    position = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(keys).orderBy("line")
    )
    return lines.join(splits, keys).select(
        "output_name",
        position.cast("int").alias("sort_position"),
        "group_value",
        "nb_tickets",
    )


def parquet_to_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive to CSV and return the CSV rows."""
    archive_path = Dataset(spark, data_dir).path("ticket_archive")
    return reanalysis.convert_to_csv(
        spark, archive_path, create_scratch_folder(spark)
    ).read()


def type_counts_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archive counts by type as JSON Lines in both null styles and return the parsed lines."""
    counts = materialize(count_by(Dataset(spark, data_dir).archive(), "type_demande"))
    styles = {"omit_nulls": JSON_LINES, "explicit_nulls": JSON_LINES_WITH_NULLS}
    layout = {
        style: Output(style, file_format) for style, file_format in styles.items()
    }
    exports = export_all(
        dict.fromkeys(styles, counts), layout, create_scratch_folder(spark)
    )
    parsed_dfs = [
        spark.read.text(export.path).select(
            F.lit(style).alias("null_style"),
            F.inline(F.array(F.from_json("value", counts.schema))),
            F.array_contains(F.json_object_keys("value"), "type_demande").alias(
                "has_type_member"
            ),
        )
        for style, export in exports.items()
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def publish_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to an empty log and return the tickets read back from it."""
    log = FolderLog(spark, create_scratch_folder(spark), TICKET_TOPIC)
    publish_tickets(Dataset(spark, data_dir).outbox(), log)
    json_key_count = F.array_size(F.json_object_keys(message_text())).alias(
        "nb_members"
    )
    return parse(log.snapshot()).select("topic", json_key_count, *TICKET_FIELDS)


def publish_to_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a copy of the topic and return both report sets side by side."""
    dataset = Dataset(spark, data_dir)
    with Workspace(spark) as workspace:
        log = FolderLog(spark, workspace.path)
        log.forward(dataset.messages(), "recording")
        return run_pipeline(dataset.outbox(), log, create_scratch_folder(spark))


def log_range_replay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 2, tzinfo=UTC),
    end: datetime = datetime(2026, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Replay the offsets for a time range (one week by default) and return the enriched tickets."""
    return backfills.replay_time_range(
        Dataset(spark, data_dir).ticket_log(), start, end
    ).tickets


def reroute_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with the four-team routing and return the team reassignments."""
    archive_path = Dataset(spark, data_dir).path("ticket_archive")
    return backfills.reroute_export(spark, archive_path, create_scratch_folder(spark))


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid and quarantined messages and return each message's verdict."""
    outputs = run_validation(
        Dataset(spark, data_dir).ticket_log(), create_scratch_folder(spark)
    )
    columns = [*MESSAGE_ID, "verdict"]
    return outputs.valid.select(columns).unionByName(outputs.quarantine.select(columns))


def repair_quarantined_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic and return the result of leniently parsing each quarantined message."""
    outputs = run_validation(
        Dataset(spark, data_dir).ticket_log(), create_scratch_folder(spark)
    )
    return repair(outputs.quarantine)


def upsert_ticket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the store and return the merged table."""
    dataset = Dataset(spark, data_dir)
    store_path = dataset.path("ticket_store")
    exports = merges.merge_into_store(
        dataset.ticket_log(), store_path, create_scratch_folder(spark)
    )
    return exports["merged"].read().drop("row_id")


def merge_log_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a day-partitioned copy of the archive and return each day's growth."""
    dataset = Dataset(spark, data_dir)
    output_base = create_scratch_folder(spark)
    archive = DailyArchive(spark, f"{output_base}/archive")
    archive.append(dataset.archive())
    added = merges.merge_into_archive(dataset.ticket_log(), archive, output_base)
    return combine_counts(
        nb_before=count_by_day(dataset.archive()),
        nb_added=count_by_day(added),
        nb_after=count_by(archive.read(), "jour"),
    )


def archive_compaction_job(
    spark: SparkSession, data_dir: str, appends: int = 4
) -> DataFrame:
    """Write the archive in several appends, compact it and return its rows with file counts."""
    tickets = Dataset(spark, data_dir).archive()
    destination = f"{create_scratch_folder(spark)}/archive"
    bucket = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(appends)
    )
    day_key = F.struct(DAY_COLUMN).alias("day")
    with Workspace(spark) as workspace:
        ingested = DailyArchive(spark, workspace.path)
        for bucket_id in range(appends):
            ingested.append(tickets.filter(bucket == bucket_id))
        report_path = create_scratch_folder(spark)
        compacted = compact_archive(
            ingested, destination, report=lambda df: df.write.parquet(report_path)
        )
        file_counts = spark.read.parquet(report_path).select(
            day_key, "nb_files_before", "nb_files_after"
        )
        file_count_lookup = Lookup(file_counts, ["day"])
    return file_count_lookup.attach_to(compacted.read().select("*", day_key)).drop(
        "day"
    )


def client_retention_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Redact inactive clients in copies of the archive and the store, and return both copies."""
    dataset = Dataset(spark, data_dir)
    table_paths = dataset.path("ticket_archive"), dataset.path("ticket_store")
    exports = apply_retention(
        dataset.ticket_log(), *table_paths, cutoff, create_scratch_folder(spark)
    )
    redacted_dfs = (
        export.read().select(F.lit(name).alias("source_table"), *TICKET_FIELDS)
        for name, export in exports.items()
    )
    return reduce(DataFrame.unionByName, redacted_dfs)


def ticket_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticket's type and priority history and return the history table."""
    return merges.write_history(
        Dataset(spark, data_dir).ticket_log(), create_scratch_folder(spark)
    )


def incremental_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily counts after each third of the topic and return the final table."""
    counts = DailyCounts(spark, create_scratch_folder(spark))
    with Workspace(spark) as workspace:
        log = FolderLog(spark, workspace.path)
        for batch_index, messages in enumerate(
            split_recording(Dataset(spark, data_dir).messages(), 3)
        ):
            log.forward(messages, f"instalment-{batch_index}")
            counts.refresh(log)
    return counts.read()
