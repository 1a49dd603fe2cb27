"""Tests for reading and writing message logs and for consumer group offsets."""

import json
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from guichet.errors import DataLossError, OutputError
from guichet.functions.offsets import lookup_by_partition
from guichet.plans.publishing import publish_texts, publish_tickets
from guichet.schemas import COMMIT_SCHEMA, MESSAGE_ID, MESSAGE_SCHEMA, TICKET_SCHEMA
from guichet.sources.logs import LATEST, FolderLog, KafkaLog, require_no_data_loss
from guichet.streaming.replay import split_recording
from tests.builders import (
    MONDAY,
    at,
    collect_multiset,
    append_messages,
    collect_dicts,
    make_df,
    make_message,
    messages,
    make_ticket,
    collect_tuples,
)

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)


class FakeKafkaConnector:
    """Test double for the batch reader, stream reader and writer of Spark's Kafka connector."""

    def __init__(self, records):
        self.records = records
        self.settings = {}
        self.sent = []

    def format(self, name):
        return self.options(format=name)

    def options(self, **settings):
        self.settings.update(settings)
        return self

    def mode(self, name):
        return self.options(mode=name)

    def load(self):
        return self.records

    def save(self):
        self.sent = collect_dicts(self.records)


@pytest.fixture
def connector(spark, monkeypatch):
    records = [
        (b"k", b"v", "client_tickets", p, o, MONDAY, 0)
        for p in (0, 1)
        for o in (4, 5, 6)
    ]
    fake_connector = FakeKafkaConnector(make_df(spark, records, KAFKA_SCHEMA))

    def fake_writer_format(writer, name):
        fake_connector.records = writer._df
        return fake_connector.format(name)

    monkeypatch.setattr(SparkSession, "read", fake_connector)
    monkeypatch.setattr(SparkSession, "readStream", fake_connector)
    monkeypatch.setattr(DataFrameWriter, "format", fake_writer_format)
    return fake_connector


def make_kafka_log(connector: FakeKafkaConnector, **kwargs) -> KafkaLog:
    return KafkaLog(connector.records.sparkSession, "broker.example:9092", **kwargs)


def test_kafka_snapshot_reads_entire_topic(connector):
    snapshot_df = make_kafka_log(
        connector, options={"kafka.security.protocol": "SSL"}
    ).snapshot()
    assert snapshot_df.schema == MESSAGE_SCHEMA
    assert collect_dicts(snapshot_df)[0] == make_message(4, b"v", key=b"k")
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "client_tickets",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    assert expected.items() <= connector.settings.items()


def test_kafka_bounded_read_discovers_partitions_and_sets_offsets(
    connector, monkeypatch
):
    admin = Mock()
    topic_descriptions = {
        "client_tickets": Mock(partitions=lambda: ["first", "second"])
    }
    admin.describeTopics().allTopicNames().get.return_value = topic_descriptions
    monkeypatch.setattr(KafkaLog, "_admin_client", lambda _log: admin)
    result_df = make_kafka_log(connector).between({0: 5}, {1: 5})
    assert collect_multiset(result_df.select(*MESSAGE_ID)) == collect_multiset(
        [(0, 5), (0, 6), (1, 4)]
    )
    bounds = [
        json.loads(connector.settings[option])
        for option in ("startingOffsets", "endingOffsets")
    ]
    assert bounds == [
        {"client_tickets": {"0": 5, "1": -2}},
        {"client_tickets": {"0": -1, "1": 5}},
    ]


def test_kafka_range_read_assigns_only_requested_partitions(connector):
    make_kafka_log(connector).within({1: range(4, 6)})
    assert "subscribe" not in connector.settings
    options = ("assign", "startingOffsets", "endingOffsets")
    bounds = [
        json.loads(connector.settings[option])["client_tickets"] for option in options
    ]
    assert bounds == [[1], {"1": 4}, {"1": 6}]


@pytest.mark.parametrize("strict", [True, False])
def test_kafka_stream_sets_starting_offsets_and_fail_on_data_loss(
    connector, folder, strict
):
    make_kafka_log(connector).stream(LATEST, folder, fail_on_data_loss=strict)
    assert connector.settings["startingOffsets"] == "latest"
    assert connector.settings["failOnDataLoss"] is strict


def test_restart_keeps_initial_offsets_after_consumer_group_advances(connector, folder):
    log = make_kafka_log(connector, partitions=2)
    first_run_df, restart_df = (
        log.stream({0: offset, 1: 7}, folder) for offset in (6, 7)
    )
    assert (
        collect_tuples(first_run_df.select(*MESSAGE_ID))
        == collect_tuples(restart_df.select(*MESSAGE_ID))
        == [(0, 6)]
    )


def test_kafka_publish_sends_values_without_key(spark, connector):
    make_kafka_log(connector, topic="events").publish(
        make_df(spark, [(b"a",)], "msg_value binary")
    )
    assert connector.sent == [{"topic": "events", "value": b"a"}]


def test_kafka_forward_adds_source_partition_and_offset_headers(spark, connector):
    messages_df = make_df(
        spark,
        [make_message(17, b"v", 3, key=b"k", topic="tickets_compte")],
        MESSAGE_SCHEMA,
    )
    make_kafka_log(connector).forward(messages_df, "delivery")
    headers = [
        {"key": "source_partition", "value": b"3"},
        {"key": "source_offset", "value": b"17"},
    ]
    assert connector.sent == [
        {"topic": "tickets_compte", "key": b"k", "value": b"v", "headers": headers}
    ]


def test_folder_bounded_read_includes_start_and_excludes_end(log):
    for partition in (0, 1, 2):
        append_messages(log, messages("abc", partition=partition))
    result_df = log.between({0: 1, 1: 3}, {0: 2})
    assert collect_multiset(result_df.select(*MESSAGE_ID)) == collect_multiset(
        [(0, 1), (2, 0), (2, 1), (2, 2)]
    )
    assert log.between({0: 3, 1: 3, 2: 3}, {}).isEmpty()


def test_offset_bounds_are_pushed_down_without_filtering_other_partitions(log, capsys):
    append_messages(log, [make_message(0, "a", partition) for partition in range(6)])
    result_df = log.between({1: 1, 4: 1}, {})
    assert collect_multiset(result_df.select("msg_partition")) == collect_multiset(
        zip([0, 2, 3, 5])
    )
    result_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,1", capsys.readouterr().out
    )


def test_offset_bounds_are_exact_across_many_noncontiguous_partitions(log):
    message_ids = [
        (partition, 2**32 + offset) for partition in range(100) for offset in range(5)
    ]
    append_messages(
        log, [make_message(offset, "a", partition) for partition, offset in message_ids]
    )
    start_offsets = {n: 2**32 + n % 4 for n in range(3, 90) if n % 7 > 1}
    end_offsets = {n: 2**32 + n % 6 for n in range(0, 120, 5)}
    assert collect_multiset(
        log.between(start_offsets, end_offsets).select(*MESSAGE_ID)
    ) == collect_multiset(
        (n, offset)
        for n, offset in message_ids
        if start_offsets.get(n, 0) <= offset < end_offsets.get(n, 2**40)
    )
    offset_ranges = {n: range(start, start + 2) for n, start in start_offsets.items()}
    assert collect_multiset(
        log.within(offset_ranges).select(*MESSAGE_ID)
    ) == collect_multiset(
        (n, offset) for n, offset in message_ids if offset in offset_ranges.get(n, ())
    )
    assert log.within({}).isEmpty()


@pytest.mark.parametrize(
    "values", [{}, {0: 7, 2: 2**40}, {2: 7, 10**9: 8}, {-1: 7, 0: 8}]
)
def test_lookup_by_partition_returns_mapped_value_or_null(spark, values):
    partitions = [None, -1, 0, 1, 2, 3, 10**9]
    df = make_df(spark, zip(partitions), "msg_partition int")
    assert collect_tuples(df.select(lookup_by_partition(values))) == [
        (values.get(n),) for n in partitions
    ]


def test_split_recording_filter_does_not_grow_with_partition_count(log, capsys):
    def append_and_count_comparisons(new_partitions: range) -> int:
        append_messages(
            log,
            [
                make_message(n + step, "a", n)
                for n in new_partitions
                for step in range(3)
            ],
        )
        split_recording(log.snapshot(), 3)[1].explain("formatted")
        return re.search(r"Condition : .*", capsys.readouterr().out)[0].count(
            "msg_offset"
        )

    assert append_and_count_comparisons(range(2)) == append_and_count_comparisons(
        range(2, 200)
    )
    for step, batch_df in enumerate(split_recording(log.snapshot(), 3)):
        assert collect_multiset(batch_df.select(*MESSAGE_ID)) == collect_multiset(
            (n, n + step) for n in range(200)
        )


def test_folder_log_supports_multiple_topics(spark, log):
    append_messages(log, [make_message(0, "a"), make_message(0, "b", topic="events")])
    assert collect_tuples(
        FolderLog(spark, log.path, "events").snapshot().select("msg_value")
    ) == [(b"b",)]


def test_publish_appends_contiguous_offsets(spark, log):
    texts_df = make_df(spark, zip(["a", "", None, "a"]), "value_text string").coalesce(
        1
    )
    assert [publish_texts(texts_df, log).nb_sent for _ in range(2)] == [3, 3]
    stored_rows = collect_tuples(
        log.snapshot().select("msg_offset", "msg_value").orderBy("msg_offset")
    )
    assert stored_rows == list(enumerate([b"a", b"", b"a"] * 2))


def test_publish_tickets_serializes_null_fields(spark, log):
    ticket = make_ticket(client_id=None, demande='"é"\n', priorite="")
    publish_tickets(make_df(spark, [ticket], TICKET_SCHEMA), log).require_complete()
    (stored_row,) = collect_dicts(log.snapshot())
    assert (json.loads(stored_row["msg_value"]), stored_row["msg_key"]) == (
        ticket,
        None,
    )


def test_publish_reports_oversized_ticket_and_sends_the_rest(spark, folder):
    size_limited_log = FolderLog(spark, folder, max_message_bytes=200)
    tickets = [make_ticket(1), make_ticket(2, demande="x" * 200)]
    result = publish_tickets(make_df(spark, tickets, TICKET_SCHEMA), size_limited_log)
    assert (result.nb_sent, size_limited_log.snapshot().count()) == (1, 1)
    assert collect_dicts(result.unsent) == tickets[1:]
    with pytest.raises(OutputError, match="1 too large"):
        result.require_complete()


def test_folder_forward_is_idempotent(spark, log):
    messages_df = make_df(spark, messages("ab"), MESSAGE_SCHEMA)
    log.forward(messages_df, "batch-0")
    log.forward(messages_df, "batch-0")
    assert collect_multiset(log.snapshot()) == collect_multiset(messages_df)


def test_data_loss_is_raised_only_when_offset_precedes_earliest_message(log):
    append_messages(
        log, [*messages("ab", 10, partition=3), *messages("ab", 10, partition=4)]
    )
    require_no_data_loss(log.snapshot(), {3: 10, 4: 99, 5: 0})
    with pytest.raises(DataLossError, match=r"\(partition 4: 7 to 9\)"):
        require_no_data_loss(log.snapshot(), {3: 10, 4: 7})
