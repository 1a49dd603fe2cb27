"""Tests for batch job outputs, idempotency and failure handling."""

import json
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from guichet.errors import MissingInputError, OutputError, SettingsError
from guichet.functions.routing import Routing
from guichet.plans import backfills, chain, merges
from guichet.plans.export import run_export
from guichet.plans.reanalysis import run_reanalysis
from guichet.plans.refresh import DailyCounts
from guichet.plans.retention import apply_retention
from guichet.plans.validation import run_validation
from guichet.schemas import ENRICHED_SCHEMA, STORE_SCHEMA, TICKET_SCHEMA
from guichet.sinks.archive import DailyArchive
from guichet.sinks.exports import require_written, build_status_report
from guichet.sources.files import FileFormat
from guichet.storage import Location
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    append_messages,
    collect_dicts,
    make_df,
    read_output_lines,
    make_message,
    messages,
    make_ticket,
    collect_tuples,
    write_parquet,
)


def inject_write_failure(monkeypatch, format_name: str) -> None:
    original_write = FileFormat.write

    def failing_write(file_format, df, path):
        if file_format.name == format_name:
            raise OSError("No space left")
        original_write(file_format, df, path)

    monkeypatch.setattr(FileFormat, "write", failing_write)


def test_export_writes_six_outputs_and_overwrites_on_rerun(log, folder, capsys):
    append_messages(log, messages([make_ticket()]))
    run_export(log, folder)
    append_messages(log, messages([make_ticket(), "unreadable"], first_offset=1))
    run_export(log, folder)

    output_dirs = {
        str(marker.parent.relative_to(folder))
        for marker in Path(folder).rglob("_SUCCESS")
    }
    assert output_dirs == {
        "tickets_enriched_parquet",
        "tickets_by_type_json",
        "analyses/tickets_by_priority_json",
        "analyses/tickets_by_team_json",
        "analyses/tickets_by_day_csv",
        "analyses/top_clients_csv",
    }
    top_clients = read_output_lines(f"{folder}/analyses/top_clients_csv")
    assert top_clients == ["client_id,nb_tickets", "1000,2", ",1"]
    stdout = capsys.readouterr().out
    assert stdout.count("written  ") == 12
    assert "Equipe Technique" in stdout


def test_reports_are_computed_from_exported_snapshot(log, folder):
    append_messages(log, messages([make_ticket()]))
    exports = run_export(log, folder)
    snapshot_files = set(exports.pop("tickets").read().inputFiles())
    assert all(
        set(report.rows.inputFiles()) == snapshot_files for report in exports.values()
    )


def test_empty_topic_produces_readable_empty_outputs(spark, log, folder):
    exports = run_export(log, folder)
    reanalysis_exports = run_reanalysis(spark, exports["tickets"].path, folder)
    status_df = build_status_report([*exports.values(), *reanalysis_exports.values()])
    assert collect_multiset(status_df.select("written", "nb_rows")) == {(True, 0): 11}


@pytest.mark.parametrize(("broken", "nb_failed"), [("parquet", 1), ("csv", 2)])
def test_failed_write_does_not_block_other_outputs(
    log, folder, monkeypatch, broken, nb_failed
):
    inject_write_failure(monkeypatch, broken)
    append_messages(log, messages([make_ticket()]))
    exports = run_export(log, folder).values()
    statuses = collect_multiset(
        build_status_report(exports).select("written", "nb_rows")
    )
    assert statuses == {(False, 0): nb_failed, (True, 1): 6 - nb_failed}
    with pytest.raises(OutputError, match="FAILED .* No space left"):
        require_written(exports)


def test_reanalysis_sorts_by_code_point_and_derives_missing_timestamps(
    spark, tmp_path, folder
):
    types = [None, "é", "z", "Z", ""]
    tickets = [
        make_ticket(type_demande=name, created_at="2026-03-02T23:30:00-01:00")
        for name in types
    ]
    schema_without_timestamps = StructType(
        [*TICKET_SCHEMA, ENRICHED_SCHEMA["equipe_support"]]
    )
    export_path = write_parquet(
        tmp_path / "export.parquet", tickets, schema_without_timestamps
    )
    reports = run_reanalysis(spark, export_path, folder)
    by_type = read_output_lines(
        f"{folder}/analyses/post_python/tickets_by_type_from_parquet.json"
    )
    assert [json.loads(line)["type_demande"] for line in by_type] == [
        "",
        "Z",
        "z",
        "é",
        None,
    ]
    assert read_output_lines(reports["day"].path) == ["jour,nb_tickets", "2026-03-03,5"]


def test_reanalysis_raises_on_missing_files_or_columns(spark, tmp_path, folder):
    for input_path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(
            MissingInputError, match=f"no Parquet files of tickets at {input_path}"
        ):
            run_reanalysis(spark, str(input_path), folder)
    raw_path = write_parquet(tmp_path / "raw.parquet", [make_ticket()], TICKET_SCHEMA)
    with pytest.raises(MissingInputError, match="lack the columns equipe_support"):
        run_reanalysis(spark, raw_path, folder)


def test_pipeline_raises_on_stage_failure(spark, log, folder, monkeypatch):
    inject_write_failure(monkeypatch, "csv")
    with pytest.raises(OutputError, match="No space left"):
        chain.run_pipeline(make_df(spark, [make_ticket()], TICKET_SCHEMA), log, folder)


def test_pipeline_raises_on_report_mismatch(spark, log, tmp_path, folder, monkeypatch):
    other_path = write_parquet(
        tmp_path / "other.parquet", [make_ticket(), make_ticket()], ENRICHED_SCHEMA
    )
    monkeypatch.setattr(
        chain, "run_reanalysis", lambda *_: run_reanalysis(spark, other_path, folder)
    )
    with pytest.raises(OutputError, match="disagree"):
        chain.run_pipeline(make_df(spark, [make_ticket()], TICKET_SCHEMA), log, folder)


def test_quarantine_preserves_raw_bytes(log, folder):
    append_messages(log, messages([make_ticket(), b"\xff cut"]))
    outputs = run_validation(log, folder)
    assert collect_tuples(outputs.valid.select("msg_offset", "created_at_ts")) == [
        (0, MONDAY)
    ]
    quarantine_df = outputs.quarantine.select("msg_offset", "msg_value", "verdict")
    assert collect_tuples(quarantine_df) == [(1, b"\xff cut", "not_json_object")]


def test_store_merge_is_idempotent(log, tmp_path, folder):
    rows = [
        make_ticket(ticket_id) | {"row_id": row_id}
        for row_id, ticket_id in enumerate([1, 2, None])
    ]
    store_path = write_parquet(tmp_path / "store.parquet", rows, STORE_SCHEMA)
    append_messages(
        log, messages([make_ticket(2, priorite=None), make_ticket(3), "unreadable"])
    )
    first_run = merges.merge_into_store(log, store_path, f"{folder}/first")
    second_run = merges.merge_into_store(
        log, first_run["merged"].path, f"{folder}/second"
    )

    def collect_merged(outputs):
        return collect_multiset(
            outputs["merged"].read().select("ticket_id", "priorite", "merge_action")
        )

    kept_row = (1, "basse", "kept")
    assert collect_merged(first_run) == collect_multiset(
        [kept_row, (2, None, "updated"), (3, "basse", "inserted")]
    )
    assert collect_merged(second_run) == collect_multiset(
        [kept_row, (2, None, "unchanged"), (3, "basse", "unchanged")]
    )
    rejected_df = first_run["set_aside"].read().select("row_id", "msg_value")
    assert collect_multiset(rejected_df) == collect_multiset(
        [(2, None), (None, b"unreadable")]
    )
    with pytest.raises(SettingsError, match="overlaps"):
        merges.merge_into_store(log, first_run["merged"].path, f"{folder}/first")


def test_archive_merge_deduplicates_and_preserves_existing_files(
    spark, log, tmp_path, folder
):
    archive = DailyArchive(spark, folder)
    output_base = str(tmp_path)
    archive.append(
        make_df(spark, [make_ticket(1) | {"created_at_ts": MONDAY}], ENRICHED_SCHEMA)
    )
    monday_files = set(Path(folder, "jour=2026-03-02").iterdir())
    late_ticket = make_ticket(2, created_at="2025-12-24")
    append_messages(
        log,
        messages(
            [
                make_ticket(1, priorite="haute"),
                late_ticket,
                late_ticket,
                make_ticket(None),
            ]
        ),
    )

    assert merges.merge_into_archive(log, archive, output_base).count() == 1
    assert merges.merge_into_archive(log, archive, output_base).count() == 0
    assert collect_multiset(
        archive.read().select("ticket_id", "priorite", "jour")
    ) == collect_multiset(
        [(1, "basse", date(2026, 3, 2)), (2, "basse", date(2025, 12, 24))]
    )
    assert set(Path(folder, "jour=2026-03-02").iterdir()) == monday_files
    rejected_df = spark.read.parquet(merges.ARCHIVE_REJECTS.below(output_base))
    assert collect_tuples(rejected_df.select("msg_offset")) == [(3,)]


def test_archive_merge_scans_only_partitions_of_incoming_or_misplaced_tickets(
    spark, log, folder
):
    archive = DailyArchive(spark, f"{folder}/archive")
    archive_rows = [
        make_ticket(1) | {"created_at_ts": None},
        make_ticket(2) | {"created_at_ts": at(days=-1)},
        make_ticket(3, created_at="2026-03-09") | {"created_at_ts": at(days=7)},
    ]
    archive.append(make_df(spark, archive_rows, ENRICHED_SCHEMA))
    for file in Path(archive.path, "jour=2026-03-09").glob("part-*"):
        file.write_text("Damage made up for the test: reading this day would fail.")
    append_messages(log, messages([make_ticket(1), make_ticket(2), make_ticket(4)]))
    assert collect_tuples(
        merges.merge_into_archive(log, archive, folder).select("ticket_id")
    ) == [(4,)]


def test_retention_erases_inactive_clients_and_is_idempotent(
    spark, log, tmp_path, either_join
):
    client_activity = [
        (1, at(days=-400)),
        (1, MONDAY),
        (2, at(microseconds=-1)),
        (3, None),
        (None, None),
    ]
    archive_rows = [
        make_ticket(client_id=client_id) | {"created_at_ts": ts}
        for client_id, ts in client_activity
    ]
    store_rows = [
        make_ticket(client_id=n) | {"row_id": n, "stored_at": at(days=-1)}
        for n in (1, 2)
    ]
    append_messages(log, messages([make_ticket(client_id=3)], key=b"2"))
    input_paths = [
        write_parquet(tmp_path / "archive.parquet", archive_rows, ENRICHED_SCHEMA),
        write_parquet(tmp_path / "store.parquet", store_rows, STORE_SCHEMA),
    ]
    erased_fields = {"client_id": None, "demande": None}
    expected = [
        collect_multiset(
            row | erased_fields if row["client_id"] == 2 else row
            for row in collect_dicts(df)
        )
        for df in map(spark.read.parquet, input_paths)
    ]
    for run_name in ("first", "on its own output"):
        outputs = apply_retention(
            log, *input_paths, MONDAY, str(tmp_path / run_name)
        ).values()
        assert [collect_multiset(output.read()) for output in outputs] == expected
        input_paths = [output.path for output in outputs]


def test_refresh_does_not_double_count_after_failure(spark, log, folder, monkeypatch):
    counts = DailyCounts(spark, folder)
    append_messages(log, messages([make_ticket(), make_ticket()]))
    assert counts.refresh(log)
    assert not counts.refresh(log)

    def raise_os_error(*_):
        raise OSError("Lost the file system")

    append_messages(
        log,
        [make_message(2, make_ticket()), make_message(0, make_ticket(), partition=4)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create_json", raise_os_error)
        counts.refresh(log)
    assert counts.offsets() == {0: 2}
    assert counts.refresh(log)
    assert collect_tuples(counts.read()) == [
        (date(2026, 3, 2), "technique", "basse", 4)
    ]
    assert counts.offsets() == {0: 3, 4: 1}


def test_replay_range_is_bounded_by_offsets_not_timestamps(log, caplog):
    caplog.set_level(logging.INFO, "guichet")
    days_by_partition = {0: [-1, 0, -5, 7, 3], 1: [-1], 2: [2, -1], 3: [9, 1]}
    append_messages(
        log,
        [
            make_message(offset, make_ticket(), partition, at(days=day))
            for partition in days_by_partition
            for offset, day in enumerate(days_by_partition[partition])
        ],
    )
    replay = backfills.replay_time_range(log, MONDAY, at(days=7))
    offsets_df = replay.tickets.select("msg_partition", "msg_offset")
    assert collect_multiset(offsets_df) == collect_multiset(
        [(0, 1), (0, 2), (2, 0), (2, 1)]
    )
    assert "Partition 0: from offset 1 to before 3" in caplog.messages


def test_reroute_updates_only_team_column(spark, tmp_path):
    row = make_ticket() | {"created_at_ts": at(days=1), "equipe_support": "Ancienne"}
    export_path = write_parquet(tmp_path / "export.parquet", [row], ENRICHED_SCHEMA)
    routing = Routing({"technique": "Atelier"}, catch_all="Accueil")
    reassignments_df = backfills.reroute_export(
        spark, export_path, str(tmp_path), routing
    )
    assert collect_tuples(reassignments_df) == [
        ("Ancienne", "Atelier", 1, True, at(days=1), at(days=1))
    ]
    rerouted_path = backfills.REROUTED.below(str(tmp_path))
    assert collect_dicts(spark.read.parquet(rerouted_path)) == [
        row | {"equipe_support": "Atelier"}
    ]
    assert collect_dicts(spark.read.parquet(export_path)) == [row]
    with pytest.raises(SettingsError, match="overlaps"):
        backfills.reroute_export(spark, rerouted_path, str(tmp_path))
