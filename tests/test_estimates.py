"""Tests comparing approximate aggregations and samples with exact results on the same tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from guichet.analytics import queries
from guichet.analytics.clients import (
    estimate_distinct_clients,
    find_heavy_hitter_clients,
)
from guichet.analytics.delays import QUANTILES_PER_MILLE, estimate_delay_quantiles
from guichet.analytics.requests import stratified_sample
from guichet.operators.tickets import enrich, parse
from guichet.sources.dataset import Dataset
from guichet.streaming.queries import stream_approx_active_clients, stream_batch_counts
from tests.builders import collect_multiset, collect_tuples
from tests.comparison import fetch_sql_rows


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_clients_per_period(spark, data_dir):
    clients_by_group = defaultdict(list)
    tickets_sql = "SELECT equipe_support, jour, client_id FROM archive_tickets"
    for team, day, client_id in fetch_sql_rows(tickets_sql, data_dir):
        if day is not None and client_id is not None:
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                clients_by_group[team, *period].append(client_id)
    actual = collect_tuples(queries.approx_distinct_clients(spark, data_dir))
    assert collect_multiset(row[:4] for row in actual) == collect_multiset(
        (*key, len(ids)) for key, ids in clients_by_group.items()
    )
    assert all(is_near(row[4], len(set(clients_by_group[row[:3]]))) for row in actual)


def test_approx_distinct_clients_at_high_cardinality(spark):
    tickets_df = spark.range(400_000).select(
        (F.col("id") % 200_000).cast("int").alias("client_id"),
        F.timestamp_seconds("id").alias("created_at_ts"),
        F.lit("Equipe Compte").alias("equipe_support"),
    )
    for *_, nb_tickets, estimate in collect_tuples(
        estimate_distinct_clients(tickets_df)
    ):
        assert is_near(estimate, min(nb_tickets, 200_000))


def test_approx_daily_active_clients(spark, data_dir):
    expected_sql = """
        SELECT msg_ts::DATE, count(*), count(DISTINCT client_id),
               count(DISTINCT client_id) FILTER (priorite IN ('haute', 'critique'))
        FROM log_tickets GROUP BY 1"""
    actual = sorted(collect_tuples(stream_approx_active_clients(spark, data_dir)))
    for row, expected_row in zip(
        actual, sorted(fetch_sql_rows(expected_sql, data_dir)), strict=True
    ):
        assert row[:2] == expected_row[:2]
        assert all(map(is_near, row[2:], expected_row[2:]))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_sql = """
        SELECT msg_partition, list_sort(list(epoch_us(msg_ts) - epoch_us(created_at_ts)))
        FROM log_tickets WHERE created_at_ts IS NOT NULL GROUP BY ROLLUP (msg_partition)"""
    delays_by_partition = dict(fetch_sql_rows(delays_sql, data_dir))
    actual = collect_tuples(queries.approx_delay_quantiles(spark, data_dir))
    assert collect_multiset(row[:2] for row in actual) == collect_multiset(
        (key, quantile)
        for key in delays_by_partition
        for quantile in QUANTILES_PER_MILLE
    )
    for partition, per_mille, nb_rows, delay in actual:
        delays = delays_by_partition[partition]
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        tolerance = nb_rows / 1000 + 1
        assert nb_rows == len(delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= nb_rows * per_mille / 1000 <= max_rank + tolerance
        )


def test_delay_quantiles_beyond_sketch_capacity(spark):
    nb_rows = 200_000
    messages_df = spark.range(nb_rows, numPartitions=4).select(
        F.lit(0).alias("msg_partition"),
        F.lit(b'{"created_at": "1970-01-01"}').alias("msg_value"),
        F.timestamp_micros(F.col("id") + 1).alias("msg_ts"),
    )
    for _, per_mille, _, delay in collect_tuples(estimate_delay_quantiles(messages_df)):
        assert abs(delay - nb_rows * per_mille / 1000) <= nb_rows / 1000


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    counts_sql = "SELECT client_id, count(*) FROM log_tickets WHERE client_id IS NOT NULL GROUP BY 1"
    counts = Counter(dict(fetch_sql_rows(counts_sql, data_dir)))
    total = counts.total()
    expected = [
        (client_id, count, total)
        for client_id, count in counts.items()
        if 200 * count >= total
    ]
    assert collect_multiset(
        queries.approx_heavy_clients(spark, data_dir)
    ) == collect_multiset(expected)


def test_heavy_hitters_with_empty_partitions(spark):
    tickets_df = spark.range(1, numPartitions=4).toDF("client_id")
    assert collect_tuples(find_heavy_hitter_clients(tickets_df)) == [(0, 1, 1)]
    assert (
        collect_tuples(find_heavy_hitter_clients(tickets_df.filter("client_id > 0")))
        == []
    )


def test_stratified_sample_is_unbiased_and_deterministic(spark, data_dir):
    population_sql = """
        SELECT msg_partition, msg_offset, equipe_support,
               if(priorite IN ('basse', 'moyenne', 'haute', 'critique'), priorite, 'other'),
               ticket_id, demande
        FROM log_tickets ORDER BY msg_ts, msg_partition, msg_offset"""
    strata = defaultdict(list)
    for row in fetch_sql_rows(population_sql, data_dir):
        strata[row[2:4]].append(row)
    sample = collect_multiset(queries.review_sample(spark, data_dir))

    in_first_half = []
    for rows in strata.values():
        sampled_indices = [index for index, row in enumerate(rows) if row in sample]
        assert len(sampled_indices) == min(50, len(rows))
        in_first_half += [
            index < len(rows) / 2 for index in sampled_indices if len(rows) > 50
        ]
    assert sample.total() == sum(min(50, len(rows)) for rows in strata.values())
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 2 / math.sqrt(
        len(in_first_half)
    )

    repartitioned_df = enrich(parse(Dataset(spark, data_dir).messages().repartition(3)))
    assert (
        collect_multiset(stratified_sample(repartitioned_df))
        == sample
        != collect_multiset(stratified_sample(repartitioned_df, seed=1))
    )


def test_micro_batch_counts_reconcile_with_log(spark, data_dir):
    expected_sql = "SELECT msg_partition, min(msg_offset), max(msg_offset), count(*) FROM ticket_log"
    actual = collect_tuples(stream_batch_counts(spark, data_dir))
    assert collect_multiset(row[:4] for row in actual) == collect_multiset(
        fetch_sql_rows(f"{expected_sql} GROUP BY 1", data_dir)
    )
    assert all(1 <= nb_batches <= nb_rows for *_, nb_rows, nb_batches in actual)
    assert max(nb_batches for *_, nb_batches in actual) == 2
