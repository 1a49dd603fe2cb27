"""End-to-end CLI tests covering arguments, environment variables, outputs and exit status."""

import json
import signal
import uuid
from pathlib import Path

import pytest

from guichet.catalog import discover_queries
from guichet.cli import build_parser, main
from guichet.cli.options import open_log, build_stream_settings
from guichet.schemas import ENRICHED_SCHEMA, STORE_SCHEMA, TICKET_SCHEMA
from guichet.sources.logs import LATEST, FolderLog, KafkaLog
from tests.builders import (
    collect_multiset,
    append_messages,
    read_output_lines,
    messages,
    make_ticket,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def guichet(spark, folder, monkeypatch, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout and stderr."""
    monkeypatch.setenv("OUTPUT_BASE", folder)
    monkeypatch.setattr("guichet.cli.get_session", lambda _name: spark)

    def run_cli(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def source(log) -> tuple:
    """Return CLI options for a log seeded with a valid, a repairable and a malformed message."""
    append_messages(
        log,
        messages(
            [
                make_ticket(1),
                make_ticket(2, type_demande="compte", priorite="Haute"),
                "?",
            ]
        ),
    )
    return ("--log", log.path)


@pytest.fixture
def stream(source, tmp_path) -> tuple:
    checkpoint = tmp_path / "checkpoint"
    return (*source, "--checkpoint", checkpoint, "--once", "--state-partitions", 1)


@pytest.fixture
def outbox(tmp_path) -> str:
    return write_parquet(tmp_path / "outbox.parquet", [make_ticket(3)], TICKET_SCHEMA)


def test_broker_is_read_from_argument_or_environment(spark, monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "first.example:9092")
    args = build_parser().parse_args(["tail", "--checkpoint", "progress"])
    assert open_log(spark, args) == KafkaLog(
        spark, "first.example:9092", "client_tickets"
    )
    assert build_stream_settings(args).start == LATEST

    command_line = (
        "export --brokers second.example:9092 --topic t --kafka-option minPartitions=9"
    )
    expected = KafkaLog(
        spark, "second.example:9092", "t", options={"minPartitions": "9"}
    )
    assert open_log(spark, build_parser().parse_args(command_line.split())) == expected


def test_generated_tickets_are_exported_reanalysed_and_converted(guichet, log, folder):
    assert "50 messages sent" in guichet(
        "generate-tickets", "--count", 50, "--log", log.path
    )
    guichet("export", "--log", log.path)
    export_path = f"{folder}/tickets_enriched_parquet"
    assert guichet("reanalyse", export_path).count("written") == 5
    by_team = read_output_lines(
        f"{folder}/analyses/post_python/tickets_by_team_from_parquet.json"
    )
    assert sum(json.loads(line)["nb_tickets"] for line in by_team) == 50
    guichet("to-csv", export_path)
    assert read_output_lines(f"{folder}/tickets_enriched.csv")[0] == ",".join(
        ENRICHED_SCHEMA.names
    )


def test_failure_prints_error_and_exits_nonzero(guichet, source, log, folder):
    assert "no Parquet files of tickets" in guichet("reanalyse", folder, status=1)
    assert "Path does not exist" in guichet(
        "export", "--log", f"{log.path}-absent", status=1
    )
    assert "overlaps the input" in guichet(
        "history", "--output", log.path, *source, status=1
    )


def test_publish_and_chain_commands(guichet, outbox, source, log):
    assert "1 messages sent" in guichet("publish", outbox, *source)
    assert "The reports agree" in guichet("chain", outbox, *source)
    assert log.snapshot().count() == 5


def test_repaired_tickets_can_be_republished(guichet, source, tmp_path):
    assert "unknown_priority" in guichet("validate", *source)
    guichet("repair", tmp_path / "repaired")
    assert "1 messages sent" in guichet("publish", tmp_path / "repaired", *source)


def test_merge_compaction_history_and_refresh_commands(guichet, source, tmp_path):
    store_path = write_parquet(
        tmp_path / "store.parquet", [make_ticket(1) | {"row_id": 1}], STORE_SCHEMA
    )
    assert "unchanged" in guichet("merge-store", store_path, *source)
    assert "2026-03-02" in guichet("merge-archive", tmp_path / "days", *source)
    compact_args = ("compact-archive", tmp_path / "days", tmp_path / "compacted")
    assert "Already compact" in guichet(*compact_args)
    assert "Compacted into" in guichet(*compact_args, "--max-rows", 1)
    assert "valid_from" in guichet("history", *source)
    assert "{0: 3}" in guichet("refresh-counts", tmp_path / "counts", *source)
    assert "No new messages" in guichet("refresh-counts", tmp_path / "counts", *source)


def test_time_range_is_reprocessed_and_rerouted(spark, guichet, source, folder):
    guichet("reprocess", "2026-03-01", "2026-03-03", *source)
    guichet(
        "reroute",
        f"{folder}/tickets_reprocessed",
        "--route",
        "compte=A",
        "--catch-all",
        "B",
    )
    rerouted_df = spark.read.parquet(f"{folder}/tickets_rerouted")
    assert collect_multiset(rerouted_df.select("equipe_support")) == {
        ("A",): 1,
        ("B",): 2,
    }


@pytest.mark.parametrize(
    ("command", "shown"), [("monitor", "Equipe Compte"), ("tail", '"Haute"')]
)
def test_console_commands_print_stream_output(guichet, stream, command, shown):
    assert shown in guichet(command, *stream, "--start", "earliest")


def test_oversized_tickets_are_saved_untruncated(spark, guichet, log, outbox, folder):
    guichet("publish", outbox, "--log", log.path, "--max-message-bytes", 10, status=1)
    assert collect_multiset(
        spark.read.parquet(f"{folder}/unsent/*")
    ) == collect_multiset([make_ticket(3)])


def test_streaming_producer_stops_gracefully_on_sigint(
    spark, guichet, log, monkeypatch
):
    original_publish = FolderLog.publish

    def publish_and_interrupt(destination, values):
        original_publish(destination, values)
        if not destination.snapshot().isEmpty():
            signal.raise_signal(signal.SIGINT)

    monkeypatch.setattr(FolderLog, "publish", publish_and_interrupt)
    guichet("generate-events", "--per-second", 5, "--log", log.path)
    assert not spark.streams.active
    assert (b"event 0",) in collect_tuples(log.snapshot().select("msg_value"))


def test_text_is_published_consumed_and_checked_for_data_loss(
    guichet, source, stream, tmp_path
):
    text = uuid.uuid4().hex
    commit_args = ("--commits", tmp_path / "commits")
    Path(tmp_path, "lines.txt").write_text(text)
    guichet("publish-text", tmp_path / "lines.txt", *source)
    guichet("generate-events", "--count", 2, *source)
    output = guichet("consume", tmp_path / "texts", "--text", *commit_args, *stream)
    assert text in output and "event 1" in output and "ticket_id" not in output
    assert guichet("consume", tmp_path / "texts", "--text", *commit_args, *stream) == ""
    assert "hole" not in guichet(
        "check-loss", "--strict", "--topic", "events", *commit_args, *source
    )


def test_show_prints_maintained_table(guichet, stream, folder):
    guichet("maintain", "type-counts", folder, *stream, "--start", "earliest")
    assert "|compte      |1 " in guichet("show", "type-counts", folder)


def test_forward_from_folder_log_requires_destination(spark, guichet, stream, folder):
    assert "--to" in guichet("forward", *stream, status=1)
    guichet("forward", *stream, "--start", "earliest", "--to", folder)
    assert FolderLog(spark, folder, "tickets_illisibles").snapshot().count() == 1


@pytest.mark.usefixtures("either_join")
def test_attach_history_enriches_stream_from_export(
    spark, guichet, stream, tmp_path, folder
):
    archive_path = write_parquet(
        tmp_path / "archive.parquet", [make_ticket()] * 2, ENRICHED_SCHEMA
    )
    guichet("attach-history", archive_path, folder, *stream, "--start", "earliest")
    enriched_df = spark.read.parquet(f"{folder}/*").select(
        "msg_offset", "nb_archived", "nb_same_type"
    )
    assert sorted(collect_tuples(enriched_df)) == [(0, 2, 2), (1, 2, 0), (2, 0, 0)]


def test_named_queries_are_listed_shown_and_saved(spark, guichet, awkward_data, folder):
    assert len(guichet("queries").splitlines()) == len(discover_queries())
    assert "Equipe Generale" in guichet("query", "tickets_by_team", awkward_data)
    guichet("query", "tickets_by_team", awkward_data, "--save", folder)
    assert spark.read.parquet(folder).count() == 4
