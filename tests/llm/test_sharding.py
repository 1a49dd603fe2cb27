from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from guichet.llm.sharding import assign_shards, jump_consistent_hash, write_shards
from guichet.session import overridden


@pytest.mark.parametrize("shards", [1, 2, 40, 300])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark, shards):
    assignments = spark.range(60_000).select(
        jump_consistent_hash("id", shards), jump_consistent_hash("id", shards + 1)
    )
    assignments = assignments.collect()
    assert all(after in (before, shards) for before, after in assignments)
    counts = Counter(after for _, after in assignments)
    expected_count = len(assignments) / (shards + 1)
    assert sorted(counts) == list(range(shards + 1))
    assert all(
        abs(count - expected_count) < 5 * expected_count**0.5
        for count in counts.values()
    )


def test_int_and_long_keys_hash_to_same_shard(spark):
    shard_differs = jump_consistent_hash("id", 40) != jump_consistent_hash(
        F.col("id").cast("int"), 40
    )
    assert spark.range(1000).filter(shard_differs).isEmpty()


def test_slots_are_contiguous_and_hot_key_is_split_across_partitions(spark):
    docs_df = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            assign_shards(docs_df, 5)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row.task for row in rows if row.doc_id is None}) > 2
    assert set(assign_shards(docs_df.repartition(7), 5).collect()) == {
        row[:3] for row in rows
    }


def test_sharding_by_text_colocates_duplicates_and_writes_in_slot_order(spark, folder):
    docs_df = spark.range(500).select(
        F.col("id").alias("doc_id"), (F.col("id") % 50).alias("text")
    )
    write_shards(assign_shards(docs_df, 4, key="text"), folder)
    written_df = spark.read.parquet(folder)
    assert (
        written_df.count(),
        written_df.select("text", "shard").distinct().count(),
    ) == (500, 50)
    for file in Path(folder).glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
