"""Test that salted joins match unsalted joins and balance partitions even with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from guichet.llm import skew
from guichet.llm.near_duplicates import group_near_duplicates
from guichet.llm.repeats import remove_repeated_passages
from guichet.llm.sketches import SimilarityConfig
from guichet.llm.skew import HotKeys
from guichet.session import overridden
from tests.builders import collect_multiset
from tests.llm.corpora import values_ordered_by_id, documents, generate_text
from tests.llm.test_near_duplicates import (
    brute_force_clusters,
    make_near_duplicate_texts,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(30_000).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.fixture
def many_hot_keys(monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _spark: 500)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how):
    hot_keys = HotKeys(rows, "key")
    assert len(hot_keys.salts) == 2
    assert collect_multiset(hot_keys.join(rows, table, how)) == collect_multiset(
        rows.join(table, "key", how)
    )


def test_salted_join_splits_hot_keys_across_partitions(spark, rows, table):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with overridden(spark, spark_conf):
        joined_df = HotKeys(rows, "key").join(rows, table, "left")
        rows_per_partition = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 3000


def test_with_count_is_exact_and_splits_hot_keys_across_partitions(spark, rows):
    non_null_df = rows.dropna()
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with overridden(spark, spark_conf):
        counted_df = HotKeys(non_null_df, "key").with_count(non_null_df, "count")
        assert collect_multiset(counted_df) == collect_multiset(
            non_null_df.join(non_null_df.groupBy("key").count(), "key")
        )
        assert (
            max(
                collect_multiset(
                    counted_df.select(F.spark_partition_id(), "count")
                ).values()
            )
            < 3000
        )


@pytest.mark.usefixtures("many_hot_keys")
def test_near_duplicates_with_hot_keys_match_brute_force(spark):
    texts = make_near_duplicate_texts() + ["the same text"] * 100
    result = sorted(
        group_near_duplicates(documents(spark, texts), SimilarityConfig(2)).collect()
    )
    assert [
        (row.n_shingles, row.component_id) for row in result
    ] == brute_force_clusters(texts, 2)


@pytest.mark.usefixtures("many_hot_keys")
def test_keeps_only_first_occurrence_of_passage_shared_by_all_documents(spark):
    texts = [
        f"{generate_text(n, 9)} before{n} {generate_text('notice', 40)} after{n}"
        for n in range(200)
    ]
    assert (
        values_ordered_by_id(
            remove_repeated_passages(documents(spark, texts)), "n_removed"
        )
        == [0] + [40] * 199
    )
