from collections import Counter

import pytest
from pyspark.sql import functions as F

from guichet.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from guichet.llm.queries import source_mix
from guichet.session import overridden


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Split the budget by weight, capping sources at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        share = (budget - sum(capped.values())) / (
            sum(weights[name] for name in uncapped) or 1
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if share * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: share * weights[name] for name in uncapped}
        capped |= newly_capped


def corpus(spark, doc_counts: dict):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_reach_capped_targets_using_full_epochs_first(spark, either_join):
    docs_df = corpus(spark, {"B": 20, "a": 150, "b": 3000, "é": 700, None: 400})
    weights = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(assign_round_robin_weights(docs_df).collect()) == weights
    rows = plan_mix(docs_df, assign_round_robin_weights(docs_df)).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += len(row.text.split()) * row.copies
    targets = compute_expected_targets(source_sizes, weights, source_sizes.total())
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=4.5)
    assert all(row.copies - row.target // row.source_size in (0, 1) for row in rows)
    assert max(row.copies for row in rows) == 3
    mixed_df = mix_sources(docs_df.repartition(5), assign_round_robin_weights(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_many_sources_are_weighted_and_capped_across_partitions(spark, capsys):
    source_sizes = {f"site{n}": 1 + 10**7 // (n + 1) ** 2 for n in range(3000)}
    rows = [(n, *source) for n, source in enumerate(source_sizes.items())]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted(source_sizes))
    }
    options = {"size": F.col("size"), "quality": F.lit(1.0), "identity": ["doc_id"]}
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = assign_round_robin_weights(docs_df)
        weights_df.explain()
        assert (
            "SinglePartition"
            not in capsys.readouterr().out.split("BroadcastExchange")[0]
        )
        assert dict(weights_df.collect()) == weights
        targets = dict(
            plan_mix(docs_df, weights_df, **options)
            .select("source", "target")
            .collect()
        )
    assert targets == pytest.approx(
        compute_expected_targets(source_sizes, weights, sum(source_sizes.values()))
    )


@pytest.mark.parametrize("budget", [-1, float("nan")])
def test_rejects_invalid_budget(spark, budget):
    weights_df = spark.createDataFrame([("a", 1.0)], ["source", "weight"])
    with pytest.raises(ValueError, match="budget"):
        plan_mix(corpus(spark, {"a": 1}), weights_df, budget=budget)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = corpus(spark, {"a": 20_000})
    quality = F.lit([1.0, 4.0, 0.0, None, float("nan")])[
        (F.col("doc_id") % 5).cast("int")
    ]
    options = {"size": F.lit(1), "quality": quality, "budget": 600}
    mixed_df = mix_sources(docs_df, assign_round_robin_weights(docs_df), **options)
    sample_counts = Counter(row.doc_id % 5 for row in mixed_df.collect())
    assert sample_counts.total() == 600 and set(sample_counts) == {0, 1}
    assert 3 < sample_counts[1] / sample_counts[0] < 5


def test_sources_without_positive_weight_are_excluded_despite_surplus_budget(spark):
    docs_df = corpus(spark, {"a": 10, "b": 10, "c": 10, "e": 10})
    weight_rows = [("a", 1.0), ("b", 0.0), ("d", 9.0), ("e", float("nan"))]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    plan_df = (
        plan_mix(docs_df, weights_df, budget=10**6)
        .select("source", "copies")
        .distinct()
    )
    assert sorted(plan_df.collect()) == [("a", 3), ("b", 0), ("c", 0), ("e", 0)]


def test_recorded_corpus_is_mixed_without_python_udfs(spark, recorded_data, capsys):
    result_df = source_mix(spark, recorded_data)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    source_stats = (
        result_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size in source_stats
    )
