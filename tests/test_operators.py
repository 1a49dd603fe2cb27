"""Tests for generic operators against pure Python reference implementations on skewed data."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from guichet.operators import ordered
from guichet.operators.counts import get_top_clients, count_by_day, find_frequent_values
from guichet.operators.forests import find_roots
from guichet.operators.joins import Lookup, join_as_of
from guichet.operators.percentiles import exact_percentiles
from guichet.session import BROADCAST_SETTING, overridden
from tests.builders import collect_multiset, make_df, collect_tuples

SCHEMA = "team string, place long, value long"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return rows with half in one group, some null group keys and values, and one null sort key."""
    rng = Random(1)
    teams = [*["hot"] * 12, None, None, *"abcdefghij"]
    sort_keys = [None, *rng.sample(range(-5000, 5000), 1500)]
    return [
        (rng.choice(teams), sort_key, rng.choice([None, *range(-4, 9)]))
        for sort_key in sort_keys
    ]


def group_rows(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -math.inf if row[1] is None else row[1]):
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("sample_size", [None, 20, 3, 0])
def test_scans_are_exact_for_any_block_boundary_sample(spark, skewed, sample_size):
    sample_df = make_df(spark, skewed[:sample_size], SCHEMA)
    result_df = ordered.OrderedBlocks(sample_df, ["team"], ["place"]).scan(
        make_df(spark, skewed, SCHEMA),
        number=ordered.RowNumber(),
        running=ordered.RunningSum("value"),
        total=ordered.GroupSum("value"),
        high=ordered.MaxBefore("value"),
        low=ordered.MinBefore("value"),
        previous=ordered.Previous("value"),
        following=ordered.Next("value"),
    )
    expected = []
    for rows in group_rows(skewed).values():
        values = [value for *_, value in rows]
        for i, row in enumerate(rows):
            preceding = [value for value in values[:i] if value is not None]
            sums = (i + 1, sum(preceding) + (values[i] or 0), sum(filter(None, values)))
            extremes = (max(preceding, default=None), min(preceding, default=None))
            expected.append(
                (*row, *sums, *extremes, [None, *values][i], [*values, None][i + 1])
            )
    assert collect_multiset(result_df) == collect_multiset(expected)


def test_hot_key_is_split_into_small_blocks(spark, skewed):
    df = make_df(spark, skewed, SCHEMA)
    blocks = ordered.OrderedBlocks(df, ["team"], ["place"])
    block_sizes = collect_multiset(blocks.assign(df).select("team", blocks.BLOCK))
    assert max(block_sizes.values()) < len(skewed) / 10


def test_ordered_blocks_reject_string_sort_key(spark):
    with pytest.raises(TypeError, match="string"):
        ordered.OrderedBlocks(make_df(spark, [], SCHEMA), ["place"], ["team"])


@pytest.mark.usefixtures("either_join")
def test_percentiles_use_nearest_rank_method(spark, skewed):
    rows = [(team, sort_key, (sort_key or 0) // 7) for team, sort_key, _ in skewed] + [
        ("alone", 0, 5)
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for team, team_rows in group_rows(rows).items():
        values = sorted(value for *_, value in team_rows)
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected.append((team, *(values[rank - 1] for rank in ranks)))
    result_df = exact_percentiles(
        make_df(spark, rows, SCHEMA), ["team"], "value", percentiles
    )
    assert collect_multiset(result_df) == collect_multiset(expected)


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_latest_candidate(spark, skewed, strict):
    left_rows = [(team, sort_key // 100) for team, sort_key, _ in skewed[1:300] if team]
    right_rows = [
        (team, sort_key // 100, value or 0)
        for team, sort_key, value in skewed[300:500]
        if team
    ]
    joined_df = join_as_of(
        make_df(spark, left_rows, "team string, place long"),
        make_df(spark, right_rows, SCHEMA),
        ["team"],
        "place",
        strict,
    )

    def find_latest_match(team: str, sort_key: int) -> tuple:
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == team and row[1] + strict <= sort_key
        ]
        return max(candidates, default=(None, None))

    result_df = joined_df.select(
        "team", "place", F.col("match.place").alias("since"), "match.value"
    )
    assert collect_multiset(result_df) == collect_multiset(
        (*row, *find_latest_match(*row)) for row in left_rows
    )


@pytest.mark.usefixtures("either_join")
def test_lookup_matches_regular_join(spark, skewed):
    df = make_df(spark, skewed, SCHEMA)
    lookup_rows = [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n"), ("unused", "u")]
    lookup_df = make_df(spark, lookup_rows, "team string, label string")
    lookup = Lookup(lookup_df, ["team"])
    for how in ("left", "inner", "semi", "anti"):
        assert collect_multiset(lookup.attach_to(df, how)) == collect_multiset(
            df.join(lookup_df, "team", how)
        ), how


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    with overridden(spark, {BROADCAST_SETTING: "1000"}):
        assert Lookup(
            make_df(spark, [("a",), ("b",)], "team string"), ["team"]
        ).is_broadcast
        assert not Lookup(
            make_df(spark, [("a" * 1000,)], "team string"), ["team"]
        ).is_broadcast


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_is_not_broadcast_despite_small_file_size(spark, capsys, how):
    lookup_df = spark.range(100).withColumn("label", F.lit("a" * 1000))
    with overridden(spark, {BROADCAST_SETTING: "50000"}):
        Lookup(lookup_df, ["id"]).attach_to(spark.range(1000), how).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_shuffled_lookup_spreads_hot_key_across_partitions(spark):
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(8000, numPartitions=8).select(join_key)
    shuffle_join_conf = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = Lookup(df.distinct(), ["key"]).attach_to(df)
        partition_sizes = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 2500


@pytest.mark.usefixtures("either_join")
def test_find_roots_handles_long_chain_star_and_random_tree(spark):
    rng = Random(2)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: 1000 for node in range(1001, 1200)}
    parents |= {node: rng.randrange(2000, node) for node in range(2001, 2100)}

    def find_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    result_df = find_roots(make_df(spark, parents.items(), "node long, parent long"))
    assert collect_multiset(result_df) == collect_multiset(
        (node, *find_root_and_depth(node)) for node in parents
    )


def test_find_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(make_df(spark, [(1, 2), (2, 1), (3, 1)], "node long, parent long"))


def test_frequent_values_threshold_is_inclusive(spark):
    value_counts = Counter({1: 6, None: 2, 2: 1, 3: 1})
    result_df = find_frequent_values(
        make_df(spark, zip(value_counts.elements()), "value int"), "value", share=0.2
    )
    assert collect_multiset(result_df) == collect_multiset([(1, 6, 10), (None, 2, 10)])


def test_top_clients_breaks_ties_by_ascending_id_with_nulls_last(spark):
    tickets_df = make_df(spark, zip([9, 9, None, 5, 3]), "client_id int")
    assert collect_tuples(get_top_clients(tickets_df, size=3)) == [
        (9, 2),
        (3, 1),
        (5, 1),
    ]


def test_count_by_day_prefers_timestamp_column_even_when_null(spark):
    tickets_df = make_df(
        spark, [("2026-03-02", None)], "created_at string, created_at_ts timestamp"
    )
    assert collect_tuples(count_by_day(tickets_df)) == [(None, 1)]
    assert collect_tuples(count_by_day(tickets_df.drop("created_at_ts"))) == [
        (date(2026, 3, 2), 1)
    ]


def test_strict_count_by_day_rejects_unparseable_timestamp_but_allows_null(spark):
    tickets_df = make_df(spark, zip([None, "hier"]), "created_at string")
    assert collect_tuples(count_by_day(tickets_df)) == [(None, 2)]
    assert collect_tuples(
        count_by_day(tickets_df.filter("created_at IS NULL"), strict=True)
    ) == [(None, 1)]
    with pytest.raises(SparkRuntimeException, match="Unreadable creation time: hier"):
        count_by_day(tickets_df, strict=True).collect()
