"""Tests that compaction preserves all rows, minimises file count and never modifies its input."""

from collections import Counter
from pathlib import Path

import pytest

from guichet.errors import MissingInputError, OutputError, SettingsError
from guichet.plans import compaction
from guichet.plans.compaction import compact_archive, list_data_files
from guichet.plans.merges import merge_into_archive
from guichet.plans.queries import archive_compaction_job
from guichet.plans.reanalysis import run_reanalysis
from guichet.schemas import ENRICHED_SCHEMA
from guichet.session import overridden
from guichet.sinks.archive import DailyArchive
from guichet.statements import inline_shared_relations
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    collect_dicts,
    make_df,
    messages,
    make_ticket,
    write_parquet,
)
from tests.comparison import assert_matches_sql
from tests.costs import measured


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> DailyArchive:
    """Build an archive from three appends of 35 Monday tickets, 10 Tuesday ones and a null row."""
    archive = DailyArchive(spark, str(tmp_path_factory.mktemp("small files")))
    rows = [
        make_ticket(n) | {"created_at_ts": MONDAY if n < 35 else at(days=1)}
        for n in range(45)
    ]
    for _ in range(3):
        archive.append(make_df(spark, [*rows, {}], ENRICHED_SCHEMA))
    return archive


def snapshot_files(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_minimises_file_count_per_partition(spark, archive, folder, either_join):
    files_before = snapshot_files(archive.path)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compacted = compact_archive(archive, folder, max_rows=10)
    assert collect_multiset(compacted.read()) == collect_multiset(archive.read())
    monday, tuesday = MONDAY.date(), at(days=1).date()
    rows_per_file = collect_multiset(list_data_files(compacted.read()).drop("file"))
    assert rows_per_file == {
        (monday, 10): 10,
        (monday, 5): 1,
        (tuesday, 10): 3,
        (None, 3): 1,
    }
    task_ids = {
        file.name.split("-")[1] for file in Path(folder).glob(f"jour={monday}/part-*")
    }
    assert len(task_ids) > 1
    assert snapshot_files(archive.path) == files_before


def test_recompaction_is_noop_unless_files_exceed_max_rows(archive, folder, tmp_path):
    compacted = compact_archive(archive, folder)
    files_before = snapshot_files(tmp_path)
    assert compact_archive(compacted, str(tmp_path / "again")) == compacted
    assert snapshot_files(tmp_path) == files_before
    assert (
        len(
            compact_archive(compacted, str(tmp_path / "again"), 100).read().inputFiles()
        )
        == 4
    )


def test_row_count_mismatch_leaves_no_output_and_allows_retry(
    archive, tmp_path, monkeypatch
):
    destination = str(tmp_path / "compacted")
    with monkeypatch.context() as patch, pytest.raises(
        OutputError, match="off by 3 rows"
    ):
        patch.setattr(compaction, "_in_full_files", lambda df, *_: df.dropna(how="all"))
        compact_archive(archive, destination)
    assert list(tmp_path.iterdir()) == []
    assert collect_multiset(
        compact_archive(archive, destination).read()
    ) == collect_multiset(archive.read())


def test_rejects_invalid_source_and_destination_paths(spark, archive, tmp_path, folder):
    with pytest.raises(SettingsError, match="overlaps"):
        compact_archive(archive, f"{archive.path}/compacted")
    with pytest.raises(SettingsError, match="already exists"):
        compact_archive(archive, str(tmp_path))
    with pytest.raises(MissingInputError):
        compact_archive(DailyArchive(spark, str(tmp_path / "absent")), folder)


def test_compaction_job_returns_all_archived_rows(spark, data_dir):
    result_df = archive_compaction_job(spark, data_dir)
    tickets_df = result_df.drop("nb_files_before", "nb_files_after")
    assert_matches_sql(
        tickets_df, inline_shared_relations("SELECT * FROM archive_tickets"), data_dir
    )
    rows = collect_dicts(result_df.select("jour", "nb_files_before", "nb_files_after"))
    rows_per_day = Counter(row["jour"] for row in rows)
    assert all(row["nb_files_after"] == 1 for row in rows)
    assert all(
        row["nb_files_before"] >= (4 if rows_per_day[row["jour"]] >= 100 else 1)
        for row in rows
    )


def test_reports_actual_file_counts_per_partition(archive, folder, tmp_path):
    reports = []
    compacted = compact_archive(
        archive, folder, 50, lambda df: reports.append(collect_multiset(df))
    )
    compact_archive(
        compacted,
        str(tmp_path / "again"),
        50,
        lambda df: reports.append(collect_multiset(df)),
    )
    file_counts_after = {MONDAY.date(): 3, at(days=1).date(): 1, None: 1}
    assert reports[0] == collect_multiset(
        (day, 3, count) for day, count in file_counts_after.items()
    )
    assert reports[1] == collect_multiset(
        (day, count, count) for day, count in file_counts_after.items()
    )


def test_compaction_job_does_not_rescan_archive_for_file_counts(spark, tmp_path):
    rows = [make_ticket() | {"created_at_ts": MONDAY}, {}] * 500
    write_parquet(tmp_path / "ticket_archive.parquet", rows, ENRICHED_SCHEMA)
    with measured(spark) as metrics:
        result_df = archive_compaction_job(spark, str(tmp_path))
    counts = collect_multiset(
        result_df.select("ticket_id", "jour", "nb_files_before", "nb_files_after")
    )
    assert counts == {(1, MONDAY.date(), 4, 1): 500, (None, None, 4, 1): 500}
    # Allow two scans per append, plus three for compaction (count, copy and verify).
    assert metrics["rows_read"] // len(rows) <= 2 * 4 + 3


def test_compaction_job_returns_no_rows_for_empty_archive(spark, tmp_path):
    write_parquet(tmp_path / "ticket_archive.parquet", [], ENRICHED_SCHEMA)
    result_df = archive_compaction_job(spark, str(tmp_path))
    assert result_df.columns == [
        *ENRICHED_SCHEMA.names,
        "jour",
        "nb_files_before",
        "nb_files_after",
    ]
    assert result_df.isEmpty()
