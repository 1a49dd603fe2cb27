"""Tests for parsing message bytes into enriched tickets. The malformed messages are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guichet.functions.routing import FOUR_TEAMS, THREE_TEAMS, Routing
from guichet.functions.times import (
    parse_iso_timestamp,
    hour_of_week,
    format_iso_timestamp,
    utc_date,
    utc_week,
)
from guichet.operators.tickets import decode, parse, with_verdict
from guichet.schemas import MESSAGE_SCHEMA, TICKET_FIELDS
from guichet.session import overridden
from tests.builders import collect_dicts, make_df, messages, make_ticket, collect_tuples

# Pairs of (payload, expected non-null fields after parsing).
PAYLOAD_CASES = [
    (make_ticket(), make_ticket()),
    (json.dumps(make_ticket(), ensure_ascii=False), make_ticket()),
    ('{"x": 1, "priorite": "", "ticket_id": 3}', {"ticket_id": 3, "priorite": ""}),
    ('{"ticket_id": 4, "client_id": 99999999999}', {"ticket_id": 4}),
    ('{"ticket_id": "5", "client_id": 12}', {"client_id": 12}),
    ('{"ticket_id": 5.0, "client_id": 12.7, "demande": "a"}', {"demande": "a"}),
    ('{"ticket_id": {"client_id": 1}, "demande": "a"}', {"demande": "a"}),
    (
        '{"type_demande": 7, "demande": {"a":1}, "priorite": [1]}',
        {"type_demande": "7", "demande": '{"a":1}', "priorite": "[1]"},
    ),
    ('{"ticket_id": 12, "ticket_id": 13}', {"ticket_id": 13}),
    ('{"ticket_id": "12", "ticket_id": 13}', {"ticket_id": 13}),
    ('{"ticket_id": 12, "ticket_id": "13"}', {}),
    ('{"demande": "a", "demande": null}', {}),
    (b'{"demande": "caf\xe9"}', {"demande": "caf\N{REPLACEMENT CHARACTER}"}),
    ('{"TICKET_ID": 1, "Type_Demande": "compte"}', {}),
    ('{"ticket_id": 7, "demande": "a", "client_id":', {}),
    ('{"ticket_id": "7", "client_id": 1, "demande": "cut of', {}),
    ('[{"ticket_id": 1}]', {}),
    *((payload, {}) for payload in (None, "", "hello", "null", "17", "{}")),
]

TIMESTAMP_CASES = {
    "2026-03-20T10:15:30.123456": datetime(2026, 3, 20, 10, 15, 30, 123456, UTC),
    "2026-03-20 10:15:30": datetime(2026, 3, 20, 10, 15, 30, 0, UTC),
    "2026-03-20T10:15:30.5Z": datetime(2026, 3, 20, 10, 15, 30, 500000, UTC),
    "2026-03-20T10:15:30+02:00": datetime(2026, 3, 20, 8, 15, 30, 0, UTC),
    "2026-03-20T23:15:30-01:00": datetime(2026, 3, 21, 0, 15, 30, 0, UTC),
    "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    "2026-03-20": datetime(2026, 3, 20, tzinfo=UTC),
    **dict.fromkeys(
        [
            None,
            "",
            "now",
            "2026",
            "1711000000",
            "10:15:30",
            "20/03/2026",
            "2026-02-30T10:00:00",
        ]
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_dialect(request, spark):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_dialect")
@pytest.mark.parametrize("fields", [TICKET_FIELDS, *zip(TICKET_FIELDS)], ids="+".join)
def test_parse_is_consistent_across_field_selections(spark, fields):
    messages_df = make_df(
        spark, messages(payload for payload, _ in PAYLOAD_CASES), MESSAGE_SCHEMA
    )
    expected = [
        {name: non_null_fields.get(name) for name in fields}
        for _, non_null_fields in PAYLOAD_CASES
    ]
    assert collect_dicts(parse(messages_df, fields).select(*fields)) == expected


ids = st.none() | st.integers(-(2**31), 2**31 - 1)
texts = st.none() | st.text()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(ids, ids, texts, texts, texts, texts), min_size=5), st.booleans()
)
def test_tickets_round_trip_through_json(spark, tickets, ensure_ascii):
    payloads = [
        json.dumps(dict(zip(TICKET_FIELDS, ticket)), ensure_ascii=ensure_ascii)
        for ticket in tickets
    ]
    parsed_df = parse(make_df(spark, messages(payloads), MESSAGE_SCHEMA))
    assert collect_tuples(parsed_df.select(*TICKET_FIELDS)) == tickets


def test_decode_preserves_null_empty_and_padded_values(spark):
    messages_df = make_df(
        spark, messages([None, b"", b" \\u00e9 ", b"\xff!"]), MESSAGE_SCHEMA
    )
    decoded = [row["value_text"] for row in collect_dicts(decode(messages_df))]
    assert decoded == [None, "", " \\u00e9 ", "\N{REPLACEMENT CHARACTER}!"]


@pytest.mark.usefixtures("either_dialect")
def test_parse_iso_timestamp_returns_utc_or_null(spark):
    df = make_df(spark, zip(TIMESTAMP_CASES), "text string")
    assert (
        dict(collect_tuples(df.select("text", parse_iso_timestamp(F.col("text")))))
        == TIMESTAMP_CASES
    )


def test_lenient_iso_parsing_matches_spark_cast_in_utc(spark):
    timestamp_strings = [
        "2026-3-2",
        " 2026-03-02T10:00:00 ",
        "2026-03-02 9:05",
        "2026-03-02T10:00:00.123456789",
        "2026-03-02T10:00:00+0200",
        "2026-03-02 10:00:00 Europe/Paris",
        "2026-03-02 10:00:00 Nowhere",
    ]
    df = make_df(spark, zip(timestamp_strings), "text string")
    with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
        expected = collect_tuples(df.select(F.try_to_timestamp("text")))
    assert collect_tuples(df.select(parse_iso_timestamp(F.col("text")))) == expected


def test_timestamps_round_trip_through_iso_format(spark):
    df = make_df(spark, zip(TIMESTAMP_CASES.values()), "time timestamp")
    assert collect_tuples(
        df.select(parse_iso_timestamp(format_iso_timestamp("time")))
    ) == list(zip(TIMESTAMP_CASES.values()))


def test_calendar_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 29, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
    ]
    calendar_df = make_df(spark, zip(timestamps), "time timestamp").select(
        utc_date("time"), utc_week("time"), hour_of_week("time", "Europe/Paris")
    )
    assert collect_tuples(calendar_df) == [
        (date(2026, 3, 29), date(2026, 3, 23), 6 * 24 + 3),
        (date(1969, 12, 31), date(1969, 12, 29), 3 * 24),
    ]


def test_routing_matches_types_exactly(spark):
    request_types = ["technique", "facturation", "compte", "Technique", None]
    routings = (FOUR_TEAMS, THREE_TEAMS, Routing({}, "Accueil"))
    teams_df = make_df(spark, zip(request_types), "type_demande string").select(
        *(routing.destination() for routing in routings)
    )
    assert collect_tuples(teams_df) == [
        ("Equipe Technique", "Equipe Tech", "Accueil"),
        ("Equipe Facturation", "Equipe Billing", "Accueil"),
        ("Equipe Compte", "Equipe Support", "Accueil"),
        ("Equipe Generale", "Equipe Support", "Accueil"),
        ("Equipe Generale", "Equipe Support", "Accueil"),
    ]


def test_verdict_reports_first_failed_validation_rule(spark):
    cases = [
        (None, "empty_message"),
        ("", "empty_message"),
        (" ", "not_json_object"),
        ("[]", "not_json_object"),
        ("null", "not_json_object"),
        ("{}", "bad_ticket_id"),
        (make_ticket(0, client_id=0), "bad_ticket_id"),
        (make_ticket(client_id=-1, created_at=""), "bad_client_id"),
        (make_ticket(created_at="hier", priorite=None), "bad_created_at"),
        (make_ticket(priorite="Haute"), "unknown_priority"),
        (make_ticket(demande=None, type_demande="autre"), "valid"),
    ]
    messages_df = make_df(
        spark, messages(payload for payload, _ in cases), MESSAGE_SCHEMA
    )
    assert [row["verdict"] for row in collect_dicts(with_verdict(messages_df))] == [
        verdict for _, verdict in cases
    ]
