"""Tests for repairing malformed messages and recovering sender sequences, using synthetic faults."""

import json
import re
from random import Random

import pytest

from guichet.analytics.log_health import find_missing_offsets
from guichet.analytics.queries import sender_run_recovery
from guichet.analytics.senders import recover_runs
from guichet.errors import DataLossError
from guichet.operators.repairs import repair
from guichet.operators.tickets import with_verdict
from guichet.plans.queries import repair_quarantined_tickets, validate_and_quarantine
from guichet.schemas import MESSAGE_SCHEMA, TICKET_FIELDS
from guichet.session import BROADCAST_SETTING, overridden
from guichet.statements import load_query_sql
from guichet.storage import Workspace
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    collect_dicts,
    make_df,
    make_message,
    messages,
    make_ticket,
    collect_tuples,
)
from tests.comparison import fetch_sql_rows


def validate_and_repair(spark, message_rows: list[dict]):
    return repair(with_verdict(make_df(spark, message_rows, MESSAGE_SCHEMA)))


def test_repair_restores_original_ticket(spark):
    original = make_ticket(5, priorite="haute")
    corruptions = [
        {"ticket_id": "5"},
        {"ticket_id": 5.0, "client_id": " 1000 "},
        {"client_id": None},
        {"client_id": 0},
        {"created_at": "02/03/2026 00:00"},
        {"created_at": int(MONDAY.timestamp())},
        {"priorite": "Haute "},
        {"priorite": "Élevée"},
    ]
    payloads = [original | corruption for corruption in corruptions]
    payloads += [
        json.dumps([original]),
        {name.upper(): value for name, value in original.items()},
    ]
    result_df = validate_and_repair(spark, messages(payloads, key=b"1000")).filter(
        "verdict <> 'valid'"
    )
    assert collect_dicts(result_df.select(*TICKET_FIELDS)) == [original] * len(payloads)
    assert set(collect_tuples(result_df.select("new_verdict"))) == {("valid",)}


def test_repair_leaves_unrecoverable_messages_invalid(spark):
    cases = [
        (None, "bad_ticket_id"),
        (b'{"ticket_id": 5, "cli', "bad_ticket_id"),
        ("[]", "bad_ticket_id"),
        (json.dumps([make_ticket(), make_ticket()]), "bad_ticket_id"),
        (make_ticket(5.5), "bad_ticket_id"),
        (make_ticket(client_id=10**12), "bad_client_id"),
        (make_ticket(created_at="30/02/2026 10:00"), "bad_created_at"),
        (make_ticket(priorite=None), "unknown_priority"),
    ]
    result_df = validate_and_repair(spark, messages(payload for payload, _ in cases))
    assert [row["new_verdict"] for row in collect_dicts(result_df)] == [
        verdict for _, verdict in cases
    ]


def test_all_quarantined_messages_are_reprocessed(spark, data_dir):
    verdicts = fetch_sql_rows(load_query_sql(validate_and_quarantine), data_dir)
    reprocessed_rows = collect_tuples(repair_quarantined_tickets(spark, data_dir))
    assert collect_multiset(row[:3] for row in reprocessed_rows) == collect_multiset(
        row for row in verdicts if row[2] != "valid"
    )
    assert any(row[-1] == "valid" for row in reprocessed_rows)


def test_offset_gaps_are_detected_at_any_position_and_length(spark):
    gaps = [(1, 1), (3, 3), (63, 63), (128, 128), (190, 193), (256, 319), (321, 600)]
    present_offsets = set(range(700)).difference(
        *(range(first, last + 1) for first, last in gaps)
    )
    messages_df = make_df(
        spark,
        [make_message(offset, None) for offset in present_offsets],
        MESSAGE_SCHEMA,
    )
    assert collect_multiset(
        find_missing_offsets(messages_df, {}).select("first_missing", "last_missing")
    ) == collect_multiset(gaps)


def test_strict_find_missing_offsets_raises_only_on_expired_offset(spark):
    messages_df = make_df(
        spark, [make_message(10, None, 2), make_message(14, None, 2)], MESSAGE_SCHEMA
    )
    assert collect_tuples(find_missing_offsets(messages_df, {2: 10}, strict=True)) == [
        (2, 11, 13, 3, "hole")
    ]
    with pytest.raises(DataLossError, match="partition 2: 4 to 9"):
        find_missing_offsets(messages_df, {2: 4}, strict=True)


def test_recovers_interleaved_runs_and_reports_sequence_gaps(spark):
    def make_run(
        key: bytes | None, start_hour: int, length: int, missing_ids: set[int]
    ) -> list[tuple]:
        timestamps = {
            n: at(hours=start_hour, minutes=5 * (n - 1)) for n in range(1, length + 1)
        }
        return [
            (make_ticket(ticket_id, created_at=ts.isoformat()), ts, key)
            for ticket_id, ts in timestamps.items()
            if ticket_id not in missing_ids
        ]

    records = [
        *make_run(b"k", 0, 60, {7, 30, 31, 40}),
        *make_run(b"k", 6, 30, set()),
        *make_run(None, 1, 50, {7}),
    ]
    retries = records[10:15]
    undated_record = (make_ticket(40, created_at="hier"), at(hours=3, minutes=15), b"k")
    records += [
        *retries,
        undated_record,
        (None, MONDAY, None),
        (make_ticket(None), MONDAY, None),
    ]
    Random(3).shuffle(records)
    message_rows = [
        make_message(n, payload, n % 3, ts, key)
        for n, (payload, ts, key) in enumerate(records)
    ]

    report_df = recover_runs(make_df(spark, message_rows, MESSAGE_SCHEMA)).report()
    columns = [
        "started_at",
        "last_number",
        "nb_received",
        "first_missing",
        "last_missing",
    ]
    assert collect_multiset(report_df.select(columns)) == collect_multiset(
        [
            (MONDAY, 60, 57, 7, 7),
            (MONDAY, 60, 57, 30, 31),
            (at(hours=6), 30, 30, None, None),
            (at(hours=1), 50, 49, 7, 7),
        ]
    )


def test_recovery_reports_gaps_of_any_length_and_counts_unmatched_tickets(spark):
    def make_run(ticket_ids: list[int], start_day: int) -> list[tuple]:
        timestamps = (at(days=start_day, minutes=i) for i in range(len(ticket_ids)))
        return [
            (make_ticket(n, created_at=ts.isoformat()), ts)
            for n, ts in zip(ticket_ids, timestamps)
        ]

    records = [
        *make_run([*range(1, 41), *range(52, 101)], 0),
        *make_run([*range(1, 41), *range(100_041, 100_101)], 1),
        *make_run([*range(1, 21), *range(71, 81)], 2),
        (make_ticket(30, created_at="1970-01-01T00:00:09"), at(days=3)),
        (make_ticket(999_999, created_at="hier"), at(days=3)),
    ]
    message_rows = [
        make_message(n, payload, sent=ts) for n, (payload, ts) in enumerate(records)
    ]
    report_df = recover_runs(make_df(spark, message_rows, MESSAGE_SCHEMA)).report()
    columns = [
        "started_at",
        "nb_received",
        "nb_missing",
        "first_missing",
        "last_missing",
    ]
    assert collect_multiset(report_df.select(columns)) == collect_multiset(
        [
            (MONDAY, 89, 11, 41, 51),
            (at(days=1), 100, 100_000, 41, 100_040),
            (at(days=2), 31, 49, 21, 29),
            (at(days=2), 31, 49, 31, 70),
            (None, 1, None, None, None),
        ]
    )


def test_future_dated_ticket_does_not_split_run(spark):
    timestamps = {n: at(minutes=n) for n in range(1, 60) if n != 27} | {
        20: at(minutes=87)
    }
    message_rows = [
        make_message(n, make_ticket(n, created_at=ts.isoformat()), sent=at(days=1))
        for n, ts in timestamps.items()
    ]
    report_df = recover_runs(make_df(spark, message_rows, MESSAGE_SCHEMA)).report()
    assert collect_tuples(
        report_df.select("first_number", "nb_received", "first_missing")
    ) == [(1, 58, 27)]


def test_large_recovery_broadcasts_only_block_summaries(spark, monkeypatch, capsys):
    original_materialize = Workspace.materialize

    def explain_and_materialize(workspace, df):
        df.explain()
        return original_materialize(workspace, df)

    monkeypatch.setattr(Workspace, "materialize", explain_and_materialize)
    message_rows = [
        make_message(
            n, make_ticket(n, created_at=at(minutes=n).isoformat()), sent=at(days=1)
        )
        for n in (1, 2, 3, 5, 6)
    ]
    with overridden(spark, {BROADCAST_SETTING: "-1"}):
        report_df = recover_runs(make_df(spark, message_rows, MESSAGE_SCHEMA)).report()
    assert collect_tuples(
        report_df.select("nb_received", "first_missing", "last_missing")
    ) == [(5, 4, 4)]
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", capsys.readouterr().out)
    assert broadcast_joins and all("[_key#" in join for join in broadcast_joins)


def test_recovered_runs_account_for_all_recorded_tickets(spark, recorded_data):
    tickets_sql = "SELECT DISTINCT ticket_id, client_id, created_at FROM log_tickets"
    ticket_count = len(
        fetch_sql_rows(f"{tickets_sql} WHERE ticket_id > 0", recorded_data)
    )
    report_df = sender_run_recovery(spark, recorded_data)
    rows = collect_dicts(report_df.drop("first_missing", "last_missing").distinct())
    runs = [row for row in rows if row["started_at"]]
    assert sum(row["nb_received"] for row in rows) == ticket_count
    assert sum(run["nb_received"] for run in runs) > 0.98 * ticket_count
    assert [run for run in runs if run["first_number"] > 3] == []
