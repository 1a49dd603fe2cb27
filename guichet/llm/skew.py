"""Salted joins for skewed keys, such as a common passage or a large group of duplicates."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.literals import array_literal
from guichet.llm.rows import sort_merge_join
from guichet.operators.counts import find_frequent_values
from guichet.session import shuffle_partitions

# Sampling affects only load balancing, never the result.
SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4


class HotKeys:
    """Keys frequent enough to each fill a shuffle partition, estimated from a sample of `df`.

    There are no more hot keys than partitions. Each gets salts in proportion to its row count, so
    replicating a table with one row per key across all salts adds at most five rows per partition.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = keys
        num_partitions = shuffle_partitions(df.sparkSession)
        sample_df = df.select(F.xxhash64(*keys).alias("key")).sample(
            SAMPLE_FRACTION, seed=0
        )
        self.salts = {
            key_hash: math.ceil(_SALTS_PER_TASK * num_partitions * count / total)
            for key_hash, count, total in find_frequent_values(
                sample_df, "key", 1 / num_partitions
            ).collect()
            if count > 1
        }

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys and all other rows."""
        is_hot = F.xxhash64(*self.keys).isin(list(self.salts))
        return df.filter(is_hot), df.filter(~is_hot)

    def with_count(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the row count per key as `output_col`. Keys must not be null.

        Most keys are counted with a window in a single shuffle. Hot keys must not be concentrated
        in one task, so they are aggregated separately and joined back.
        """
        hot_df, other_df = self.split(df)
        counted_df = other_df.withColumn(
            output_col, F.count("*").over(Window.partitionBy(*self.keys))
        )
        hot_counts = hot_df.groupBy(*self.keys).agg(F.count("*").alias(output_col))
        return counted_df.unionByName(self.join(hot_df, hot_counts))

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti `sort_merge_join`, salting the hot keys.

        A row's salt is a hash of its content, so partitioning is deterministic across task retries.
        """
        if not self.salts:
            return sort_merge_join(df, table, list(self.keys), how)
        key_hash = F.xxhash64(*self.keys)
        hot_hashes = array_literal(self.salts, "long")
        salt_counts = array_literal(self.salts.values(), "long")
        num_salts = F.when(
            key_hash.isin(*self.salts),
            F.map_from_arrays(hot_hashes, salt_counts)[key_hash],
        )
        salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), num_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(num_salts - 1)))
        salted_df = df.withColumn("_salt", salt)
        replicated_df = table.withColumn("_salt", all_salts)
        return sort_merge_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")
