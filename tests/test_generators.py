"""Tests for the synthetic ticket generators."""

from collections import Counter

import pytest

from guichet.schemas import TICKET_SCHEMA
from guichet.sources.generators import (
    VOCABULARIES,
    generate_ticks,
    stream_ticks,
    synthetic_tickets,
)
from tests.builders import (
    MONDAY,
    collect_multiset,
    collect_dicts,
    make_df,
    collect_tuples,
)

TICK_SCHEMA = "value long, timestamp timestamp"


@pytest.mark.parametrize("vocabulary", VOCABULARIES.values(), ids=VOCABULARIES)
def test_ticket_ids_are_sequential_and_fields_are_uniform_and_independent(
    spark, vocabulary
):
    nb_tickets = 36_000
    tickets = collect_dicts(
        synthetic_tickets(generate_ticks(spark, nb_tickets), vocabulary)
    )
    assert [row["ticket_id"] for row in tickets] == list(range(1, nb_tickets + 1))
    client_ids = {row["client_id"] for row in tickets}
    assert client_ids <= set(vocabulary.clients) and len(client_ids) > 0.95 * len(
        vocabulary.clients
    )

    counts = Counter(
        (row["demande"], row["type_demande"], row["priorite"]) for row in tickets
    )
    nb_combinations = (
        len(vocabulary.requests) * len(vocabulary.types) * len(vocabulary.priorities)
    )
    assert list(counts.values()) == pytest.approx(
        [nb_tickets / nb_combinations] * nb_combinations, rel=0.2
    )


def test_output_depends_on_seed_not_partitioning(spark):
    ticks_df = make_df(spark, [(value, MONDAY) for value in range(50)], TICK_SCHEMA)
    tickets = collect_multiset(synthetic_tickets(ticks_df))
    assert collect_multiset(synthetic_tickets(ticks_df.repartition(3))) == tickets
    assert collect_multiset(synthetic_tickets(ticks_df, seed=1)) != tickets


def test_ticket_id_wraps_to_one_instead_of_overflowing(spark):
    ticks_df = make_df(spark, [(2**31 - 2, MONDAY), (2**31 - 1, MONDAY)], TICK_SCHEMA)
    assert collect_tuples(synthetic_tickets(ticks_df).select("ticket_id")) == [
        (2**31 - 1,),
        (1,),
    ]


def test_unbounded_generator_returns_stream_with_ticket_schema(spark):
    tickets_df = synthetic_tickets(stream_ticks(spark))
    assert tickets_df.isStreaming
    assert tickets_df.schema.simpleString() == TICKET_SCHEMA.simpleString()
