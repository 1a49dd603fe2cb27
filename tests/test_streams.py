"""Tests for streaming jobs with late messages, restarts and replayed batches."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from guichet.errors import DataLossError
from guichet.plans.merges import merge_into_archive
from guichet.plans.reanalysis import run_reanalysis
from guichet.sources.logs import EARLIEST, FolderLog
from guichet.streaming import alerts, console, totals
from guichet.streaming.job import StreamJob, StreamSettings
from guichet.streaming.replay import rehearsal
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    append_messages,
    make_message,
    messages,
    make_ticket,
    collect_tuples,
)


def collect_results_per_batch(spark, job, *batches: list[dict]):
    """Yield the job's output rows after each batch, restarting and replaying that batch before the next."""
    with rehearsal(spark, job) as harness:
        for batch in batches:
            append_messages(harness.log, batch)
            harness.catch_up()
            yield collect_multiset(job.read())
            harness.forget_last_batch()


def test_monitor_prints_twenty_untruncated_tickets_and_all_counts(log, folder, capsys):
    text = "une demande bien plus longue que vingt caractères"
    append_messages(
        log,
        messages(
            make_ticket(demande=text, type_demande=f"type {n}") for n in range(25)
        ),
    )
    console.Monitor().run(
        log, StreamSettings(folder, EARLIEST, once=True, state_partitions=2)
    )
    output = capsys.readouterr().out
    assert output.count(text) == 20
    assert all(f"|type {n}" in output for n in range(25))


def test_monitor_prints_counts_without_row_limit(log, folder, capsys):
    append_messages(
        log, messages(make_ticket(type_demande=f"type {n}") for n in range(10_050))
    )
    console.Monitor().run(
        log, StreamSettings(folder, EARLIEST, once=True, state_partitions=2)
    )
    assert capsys.readouterr().out.count("\n|type ") == 10_050


def test_job_starts_at_latest_offset_and_resumes_from_checkpoint(log, folder, capsys):
    append_messages(log, messages(["before the start"]))
    running_job = console.Tail().start(
        log, StreamSettings(folder, interval="100 milliseconds")
    )
    try:
        append_messages(log, messages(["while it runs"], first_offset=1))
        running_job.queries[0].processAllAvailable()
    finally:
        running_job.stop()
    append_messages(log, messages(["while it is stopped"], first_offset=2))
    console.Tail().run(log, StreamSettings(folder, once=True))
    output = capsys.readouterr().out
    texts = ("before the start", "while it runs", "while it is stopped")
    assert [output.count(text) for text in texts] == [0, 1, 1]


def test_strict_job_detects_data_loss_before_consuming_any_messages(log, folder):
    settings = StreamSettings(folder, once=True)
    backlog_file = append_messages(log, messages("ab", partition=3))
    console.Tail().run(log, settings)
    backlog_file.unlink()
    append_messages(log, messages("z", first_offset=9, partition=3))
    with pytest.raises(DataLossError, match="partition 3: 2 to 8"):
        console.Tail().run(log, settings)


def test_strict_job_allows_consumed_messages_to_expire(spark, tmp_path, folder):
    log = FolderLog(spark, str(tmp_path / "a log, 100% é"))
    settings = StreamSettings(folder, EARLIEST, once=True)
    for first_offset in (0, 2):
        file = append_messages(log, messages("ab", first_offset))
        console.Tail().run(log, settings)
        file.unlink()
    append_messages(log, messages("z", first_offset=5))
    with pytest.raises(DataLossError, match="partition 0: 4 to 4"):
        console.Tail().run(log, settings)


def test_data_loss_error_excludes_intact_emptied_and_new_partitions(log, folder):
    settings = StreamSettings(folder, EARLIEST, once=True)
    _, *expired_files = [
        append_messages(log, messages("ab", partition=partition))
        for partition in range(4)
    ]
    console.Tail().run(log, settings)
    for file in expired_files:
        file.unlink()
    first_offsets = {0: 7, 1: 2, 2: 5, 4: 9}
    append_messages(
        log,
        [
            make_message(offset, None, partition)
            for partition, offset in first_offsets.items()
        ],
    )
    with pytest.raises(DataLossError, match=r"\(partition 2: 2 to 4\)"):
        console.Tail().run(log, settings)


def test_backlog_is_processed_in_bounded_batches(spark, log, folder):
    job = totals.BatchAudit(spark, f"{folder}/table")
    job.batch_messages = 1
    for partition in range(3):
        append_messages(log, messages("ab", partition=partition))
    job.run(log, StreamSettings(f"{folder}/checkpoint", EARLIEST, once=True))
    assert collect_multiset(
        job.read().select("batch_id", "nb_rows")
    ) == collect_multiset([(0, 2), (1, 2), (2, 2)])


def test_sink_failure_stops_all_queries(spark, log, folder):
    def fail_batch(*_):
        raise OSError("The second output broke")

    class TwoSinkJob(StreamJob):
        def outputs(self, stream):
            failing_writer = stream.writeStream.foreachBatch(fail_batch)
            return {
                "healthy": stream.writeStream.format("noop"),
                "broken": failing_writer,
            }

    append_messages(log, messages(["a"]))
    with pytest.raises(StreamingQueryException, match="The second output broke"):
        TwoSinkJob().run(log, StreamSettings(folder, EARLIEST))
    assert not spark.streams.active


def test_job_preserves_session_config(spark, log, folder):
    original_conf = spark.conf.getAll
    settings = StreamSettings(f"{folder}/checkpoint", once=True, state_partitions=3)
    totals.ClientStates(spark, f"{folder}/table").run(log, settings)
    assert spark.conf.getAll == original_conf


def test_job_rejects_existing_table_with_new_checkpoint(spark, log, folder):
    job = totals.BatchAudit(spark, f"{folder}/table")
    append_messages(log, messages(["a"]))
    job.run(log, StreamSettings(f"{folder}/first", EARLIEST, once=True))
    with pytest.raises(StreamingQueryException, match="needs a new output folder"):
        job.run(log, StreamSettings(f"{folder}/second", EARLIEST, once=True))


def test_batch_writes_only_changed_counts(spark, folder):
    job = totals.TypeCounts(spark, folder)
    *_, counts = collect_results_per_batch(
        spark, job, messages([make_ticket(), None]), messages([None], 2)
    )
    assert counts == collect_multiset([("technique", 1), (None, 2)])
    assert collect_tuples(job.table.read_batch(1)) == [(None, 2, 1)]


def test_client_state_counts_late_ticket_without_replacing_latest(spark, folder):
    older = make_ticket(2, created_at="2026-01-01")
    undated = make_ticket(3, created_at=None)
    *_, states = collect_results_per_batch(
        spark,
        totals.ClientStates(spark, folder),
        messages([make_ticket(1, priorite=None)]),
        messages([older, undated], first_offset=1, sent=at(days=1)),
    )
    assert states == collect_multiset([(1000, 3, 1, MONDAY, "technique", None)])


def test_leaderboard_counts_all_tickets_for_newly_ranked_client(spark, folder):
    before, after = collect_results_per_batch(
        spark,
        totals.Leaderboard(spark, folder, size=2),
        messages(
            make_ticket(client_id=client_id)
            for client_id in [1, 1, 1, None, None, None, 5, 5]
        ),
        messages([make_ticket(client_id=5)], partition=1),
    )
    assert before == collect_multiset([(1, 1, 3), (2, None, 3)])
    assert after == collect_multiset([(1, 1, 3), (2, 5, 3)])


def test_late_and_undated_tickets_are_quarantined(spark, folder):
    job = totals.HourlyTeamCounts(spark, folder)
    *_, counts = collect_results_per_batch(
        spark,
        job,
        [
            make_message(0, make_ticket(1), sent=at(days=1)),
            make_message(1, make_ticket(2, created_at="hier")),
        ],
        [make_message(2, make_ticket(3), sent=at(days=1, microseconds=1))],
    )
    assert counts == collect_multiset([(MONDAY, "Equipe Technique", 1)])
    assert collect_multiset(
        spark.read.parquet(job.set_aside_path).select("ticket_id")
    ) == collect_multiset([(2,), (3,)])


def test_audit_skips_empty_batches(spark, folder):
    job = totals.BatchAudit(spark, folder)
    *_, audit = collect_results_per_batch(
        spark, job, messages("ab"), [], messages("c", first_offset=7)
    )
    assert audit == collect_multiset([(0, 0, 0, 1, 2), (2, 0, 7, 7, 1)])
    assert job.table.batches() == [0, 2]


def test_late_message_retracts_silence_alert(spark, folder):
    before, after = collect_results_per_batch(
        spark,
        alerts.SilenceAlerts(spark, folder),
        [
            make_message(0, None),
            make_message(1, make_ticket()),
            make_message(2, make_ticket(), sent=at(hours=2)),
        ],
        [make_message(0, make_ticket(), partition=1, sent=at(hours=1))],
    )
    open_alert = ("Equipe Generale", MONDAY, None)
    assert before == collect_multiset(
        [open_alert, ("Equipe Technique", MONDAY, at(hours=2))]
    )
    assert after == collect_multiset([open_alert])


def test_idle_partition_retains_max_event_time_across_batches(spark, folder):
    def make_ticket_at(**time_offset: float) -> dict:
        return make_ticket(created_at=at(**time_offset).isoformat())

    *_, flagged = collect_results_per_batch(
        spark,
        alerts.OutOfOrderAlerts(spark, folder),
        messages([make_ticket_at(hours=7)]),
        messages([make_ticket_at(hours=0)], partition=1),
        messages(
            [make_ticket_at(hours=1), None, make_ticket_at(hours=0)], first_offset=1
        ),
    )
    assert flagged == collect_multiset([(0, 3, MONDAY, at(hours=7))])


def test_late_tickets_merge_and_extend_bursts(spark, folder):
    def make_messages_at(*minutes: int) -> list[dict]:
        return [
            make_message(0, make_ticket(), 100 + minute, at(minutes=minute))
            for minute in minutes
        ]

    initial, merged, extended = collect_results_per_batch(
        spark,
        alerts.BurstAlerts(spark, folder),
        make_messages_at(0, 10, 40, 50, 55),
        make_messages_at(25),
        make_messages_at(-29, 85),
    )
    assert initial == collect_multiset([(1000, at(minutes=40), at(minutes=55), 3, 0)])
    assert merged == collect_multiset([(1000, MONDAY, at(minutes=55), 6, 0)])
    assert extended == collect_multiset([(1000, at(minutes=-29), at(minutes=55), 7, 0)])


def test_late_technical_ticket_updates_existing_billing_follow_up(spark, folder):
    billing_ticket = make_ticket(type_demande="facturation")
    initial, _, updated = collect_results_per_batch(
        spark,
        alerts.BillingFollowUps(spark, folder),
        [
            make_message(0, make_ticket()),
            make_message(1, billing_ticket, sent=at(days=1)),
        ],
        [make_message(2, billing_ticket, sent=at(days=30))],
        [
            make_message(0, make_ticket(), 1, at(hours=5)),
            make_message(1, make_ticket(), 1, at(microseconds=-1)),
        ],
    )
    assert initial == collect_multiset([(0, 1, 1000, 1, MONDAY)])
    assert updated == collect_multiset(
        [(0, 1, 1000, 2, at(hours=5)), (0, 2, 1000, 0, None)]
    )
