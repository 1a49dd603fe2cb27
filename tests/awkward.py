"""Generate a synthetic test dataset with malformed messages and edge-case values.

Values come from short lists and timestamps from a half-hour grid, so ties, duplicates and gaps of
exactly 30 minutes, an hour, a day or a week are common. One client is a hot key, with about a third
of the tickets.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from operator import itemgetter
from pathlib import Path
from random import Random

from guichet import schemas
from guichet.functions.priorities import PRIORITIES
from guichet.functions.routing import FOUR_TEAMS, KNOWN_TYPES
from tests.builders import make_message, make_ticket, write_parquet

TEXTS = [
    None,
    "",
    " ",
    "null",
    '""',
    "  ÉCRAN \t figé\r\n",
    "écran figé",
    "écran figé 🙂",
    'virgule, "guillemets" et \\ barre\\',
    "ligne\rseule\nsuite",
    "﻿marque en tête",
    "#commence par un dièse",
    "facture " * 8_000,
]
_TICKET_REFERENCES = [
    "Relance #1",
    "voir # puis #002 et #3",
    "#3",
    "suite de #4",
    "#99999999999999999999",
]
_TYPES = [
    *KNOWN_TYPES * 5,
    None,
    "",
    " Technique ",
    "compt",
    'a,"b"\n',
    "null",
    "～",
    "🙂",
]
_PRIORITIES = [*PRIORITIES * 3, None, "", "Haute", "basse "]
_CLIENTS = [*[7] * 12, 8, 8, 8, 9, 9, None, None, 0, -1, 2**31 - 1, *range(20, 32)]
_TEAMS = [*FOUR_TEAMS.by_type.values(), FOUR_TEAMS.catch_all, None, ""]
_EDGE_CASE_TIMES = [
    None,
    "",
    "inconnue",
    "1772409600",
    "02/03/2026 10:00",
    "2026-02-30T10:00:00",
    "1969-12-31T23:59:59.999999",
    "1582-10-04",
    "9999-12-31T12:00:00",
]
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"42",
    b'"texte"',
    b"bonjour",
    b'[{"ticket_id": 1, "type_demande": "compte"}]',
    b'{"ticket_id": 7, "type_demande": "compte", "client_id":',
    b'{"ticket_id": "5", "client_id": 5.0, "type_demande": "compte"}',
    b'{"ticket_id": 1, "ticket_id": "2", "client_id": "3", "client_id": 4}',
    b'{"ticket_id": 2147483648, "client_id": -2147483648, "priorite": [1], "demande": {"a":1}}',
    b'{"TICKET_ID": 3, "canal": "web", "canal": 1e3, "type_demande": 7, "priorite": true}',
    b'{"meta": {"type_demande": "compte"}, "caf\\u00e9": null}',
    b'{"tags" : ["a", ":", "b"], "n": -120.50, "big": 123456789012345678901234567890, "": ""}',
    b'{"demande": "bad \\x escape", "priorite": "haute"}',
    b'{"demande": "raw \n line break \\" here", "priorite": "haute"}',
    b'{"ticket_id": 012, "priorite": "haute"}',
    json.dumps(make_ticket(), ensure_ascii=False).encode("latin-1"),
]
_EDGE_CASE_EVENTS = [
    None,
    "",
    "Event 1",
    "event 2\n",
    "event -1",
    "event " + "9" * 19,
    b"caf\xe9",
]
_FIRST_OFFSETS = {0: 0, 1: 50, 5: 2**32 - 10}


def write_dataset(folder: Path) -> str:
    rng = Random(7)
    sent_tickets = _generate_tickets(
        rng, _generate_times(rng, "2026-03-01", [0, 1, 2, 7, 8, 21, 22, 28], 500)
    )
    payloads = [
        (_encode_json(rng, ticket), timestamp) for ticket, timestamp in sent_tickets
    ]
    payloads += [
        (payload, rng.choice(sent_tickets)[1]) for payload in _EDGE_CASE_PAYLOADS * 3
    ]
    ticket_log = _generate_log(rng, sorted(payloads, key=itemgetter(1)))
    ticket_log.append(make_message(3, make_ticket(), partition=9))
    text_log = _generate_log(rng, _generate_events(rng), schemas.TEXT_TOPIC)
    outbox = [
        ticket
        for ticket, _ in _generate_tickets(
            rng, _generate_times(rng, "2026-04-06", [0, 1], 80)
        )
    ]
    topic_tickets = [ticket for ticket, _ in sent_tickets]
    tables = {
        "ticket_log": (ticket_log, schemas.MESSAGE_SCHEMA),
        "text_log": (text_log, schemas.MESSAGE_SCHEMA),
        "ticket_archive": (
            _generate_archive(rng, topic_tickets),
            schemas.ENRICHED_SCHEMA,
        ),
        "ticket_outbox": ([*outbox, {}], schemas.TICKET_SCHEMA),
        "ticket_store": (_store(rng, topic_tickets + outbox), schemas.STORE_SCHEMA),
        "group_commits": (
            _generate_commits(rng, ticket_log + text_log),
            schemas.COMMIT_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rng.sample(rows, len(rows)), schema)
    return str(folder)


def _generate_times(
    rng: Random, start_date: str, day_offsets: list[int], count: int
) -> list[datetime]:
    start = datetime.fromisoformat(start_date).replace(tzinfo=UTC)
    return sorted(
        start
        + timedelta(
            days=rng.choice(day_offsets),
            minutes=30 * rng.choice([-1, 0, 0, 0, 1, 2, 3, 5, 14]),
            microseconds=rng.choice([-1, 0, 0, 0, 1]),
        )
        for _ in range(count)
    )


def _generate_tickets(
    rng: Random, timestamps: list[datetime]
) -> list[tuple[dict, datetime]]:
    """Generate one ticket per timestamp. About 20% are retries or corrections."""
    tickets: list[dict] = []
    for timestamp in timestamps:
        if tickets and rng.random() < 0.2:
            correction = rng.choice([{}, {"priorite": rng.choice(_PRIORITIES)}])
            tickets.append(rng.choice(tickets[-10:]) | correction)
            continue
        created_at = timestamp - timedelta(
            hours=rng.choice([0, 0, 0, 0, -1, 6, 24, 25])
        )
        tickets.append(
            make_ticket(
                rng.choice([None, 0, *[1, 2, 3, 4] * 4]),
                client_id=rng.choice(_CLIENTS),
                created_at=_format_time_randomly(rng, created_at),
                demande=rng.choice(TEXTS + _TICKET_REFERENCES * 2),
                type_demande=rng.choice(_TYPES),
                priorite=rng.choice(_PRIORITIES),
            )
        )
    return list(zip(tickets, timestamps))


def _format_time_randomly(rng: Random, timestamp: datetime) -> str | None:
    naive = timestamp.replace(tzinfo=None)
    localized = timestamp.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
    variants = [
        naive.isoformat(),
        str(naive),
        f"{naive.isoformat()}Z",
        localized.isoformat(),
    ]
    return rng.choice(
        [*variants * 2, str(timestamp.date()), rng.choice(_EDGE_CASE_TIMES)]
    )


def _encode_json(rng: Random, fields: dict) -> bytes:
    shuffled_fields = dict(rng.sample(list(fields.items()), len(fields)))
    return json.dumps(shuffled_fields, ensure_ascii=rng.random() < 0.5).encode()


def _generate_events(rng: Random) -> list[tuple]:
    return [
        (
            rng.choice([*[f"event {rng.randrange(6)}"] * 14, *_EDGE_CASE_EVENTS]),
            timestamp,
        )
        for timestamp in _generate_times(rng, "2026-03-01", [0, 1], 90)
    ]


def _generate_log(
    rng: Random, payloads: list[tuple], topic: str = schemas.TICKET_TOPIC
) -> list[dict]:
    offsets, log = dict(_FIRST_OFFSETS), []
    for payload, timestamp in payloads:
        partition = rng.choice(list(offsets))
        key = rng.choice([None, b"7", b"8", b"9", b""])
        sent_at = timestamp - timedelta(days=rng.random() < 0.05)
        log.append(
            make_message(offsets[partition], payload, partition, sent_at, key, topic)
        )
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 9])
    return log


def _generate_archive(rng: Random, topic_tickets: list[dict]) -> list[dict]:
    # Daylight saving time ends in Europe on the start date.
    timestamps = _generate_times(
        rng, "2025-10-26", [0, 1, 7, 8, 14, 21, 28, 29, 64, 71, 78, 85, 86], 900
    )
    timestamps += _generate_times(rng, "1970-01-01", [0], 8)
    tickets_with_ts = _generate_tickets(rng, timestamps) + [
        (ticket, None) for ticket in topic_tickets[:40]
    ]
    rows = [
        ticket | {"created_at_ts": timestamp, "equipe_support": rng.choice(_TEAMS)}
        for ticket, timestamp in tickets_with_ts
    ]
    return [*rows, *rng.choices(rows, k=50), *[rows[400]] * 60, {}, {}]


def _store(rng: Random, tickets: list[dict]) -> list[dict]:
    overrides = [{}, {}, {}, {"priorite": None}, {"demande": "?cran fig?"}]
    stored_at = datetime(2026, 3, 1, tzinfo=UTC)
    return [
        ticket | rng.choice(overrides) | {"row_id": 3 * i, "stored_at": stored_at}
        for i, ticket in enumerate(rng.choices(tickets, k=300))
    ]


def _generate_commits(rng: Random, log: list[dict]) -> list[dict]:
    commits = [
        {
            "group_id": rng.choice([schemas.TICKET_GROUP, "audit"]),
            "topic": message["topic"],
            "msg_partition": message["msg_partition"],
            "next_offset": message["msg_offset"] + rng.choice([0, 1, 1, 5]),
            "committed_at": message["msg_ts"].replace(
                minute=0, second=0, microsecond=0
            ),
        }
        for message in rng.choices(
            [row for row in log if row["msg_partition"] in (0, 5)], k=150
        )
    ]
    base_commit = commits[0] | {
        "group_id": schemas.TICKET_GROUP,
        "topic": schemas.TICKET_TOPIC,
    }
    out_of_range_commit = base_commit | {"msg_partition": 1, "next_offset": 20}
    return [*commits, out_of_range_commit, base_commit | {"msg_partition": 77}]
