"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from guichet.catalog import discover_queries
from guichet.session import overridden

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""

    def explain_query(name: str) -> str:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, awkward_data).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", ["decode_value", "parse_tickets", "enrich_tickets"])
def test_parsing_uses_no_shuffle_or_python_udf(plan_of, name):
    assert not re.search("Exchange|Python|Pandas|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name", ["tickets_by_type", "tickets_by_team", "tickets_by_day"]
)
def test_count_parses_one_field_once_and_shuffles_only_partial_counts(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 1)
    assert "partial_count" in plan and "ReadSchema: struct<msg_value:binary>" in plan
    assert "StructField(demande" not in plan


def test_archive_reports_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("client_cohort_activity")
    assert "PushedFilters: [IsNotNull(client_id), IsNotNull(created_at_ts)]" in plan
    assert "ReadSchema: struct<client_id:int,created_at_ts:timestamp>" in plan


@pytest.mark.parametrize("name", ["rising_request_words", "top_requests_per_type"])
def test_text_queries_scan_source_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_total_reuses_exchange_from_grouped_counts(spark, awkward_data, capsys):
    heavy_clients_df = QUERIES["approx_heavy_clients"](spark, awkward_data)
    heavy_clients_df.collect()
    heavy_clients_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_top_clients_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of("top_clients")


@pytest.mark.parametrize(
    "name",
    [
        "review_sample",
        "top_requests_per_type",
        "top_clients_per_team_month",
        "partition_hot_keys",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "team_triage_queue",
        "client_concentration",
        "priority_escalations",
        "consumer_commit_latency",
    ],
)
def test_row_level_windows_are_partitioned_by_block(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"- Window .*", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_peak_load_is_partitioned_by_team_and_candidate_minute(plan_of):
    plan = plan_of("peak_hour_load")
    assert re.search(r"hashpartitioning\(team#\d+, contender#\d+L, \d+\)", plan)
