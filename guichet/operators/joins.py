"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from guichet.functions.literals import array_literal
from guichet.operators.counts import find_frequent_values
from guichet.operators.ordered import MaxBefore, OrderedBlocks
from guichet.session import get_broadcast_threshold, shuffle_partitions
from guichet.storage import Workspace, materialize

_FIELD_BYTES = 8


class Lookup:
    """A lookup table with few rows per key, materialized once and joined to inputs of any size.

    Its measured size determines the join strategy. A small table is broadcast. A large one uses a
    salted shuffle join: input rows with a hot key are spread across partitions, and that key's
    lookup entries are replicated for each salt value.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], workspace: Workspace | None = None
    ):
        observation = Observation()
        workspace = workspace or Workspace(table.sparkSession)
        nb_bytes = F.zeroifnull(
            F.sum(_estimate_bytes(F.struct(*table.columns), table.schema))
        )
        self.table = workspace.materialize(
            table.observe(observation, nb_bytes.alias("bytes"))
        )
        self.keys = list(keys)
        self.is_broadcast = observation.get["bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup (left, inner, semi or anti). The shuffle join reads `df` twice."""
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        nb_partitions = shuffle_partitions(df.sparkSession)
        is_hot = self._is_hot(df, nb_partitions)
        # Salt by partition id, which is stable across task retries, unlike a random value.
        salt = F.when(is_hot, F.spark_partition_id() % nb_partitions).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, nb_partitions - 1).otherwise(0))
        )
        replicated = self.table.withColumn("_salt", all_salts)
        salted = df.withColumn("_salt", salt)
        return salted.join(
            hint_shuffle_join(replicated), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _is_hot(self, df: DataFrame, nb_partitions: int) -> Column:
        """Return a predicate matching keys with enough rows to fill a shuffle partition.

        At most `nb_partitions` keys can qualify.
        """
        key_hash = F.xxhash64(*self.keys)
        hot_keys = find_frequent_values(
            df.select(key_hash.alias("key")), "key", share=1 / nb_partitions
        )
        return key_hash.isin([row.key for row in hot_keys.collect()])


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so neither side is broadcast.

    Spark estimates a stored table by its compressed size and could broadcast many times that much.
    """
    return table.hint("merge")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two aggregates, treating null join keys as equal."""
    join_key = F.struct(*keys)
    right_values = right.withColumn("_group", join_key).drop(*keys)
    return (
        left.withColumn("_group", join_key).join(right_values, "_group").drop("_group")
    )


def join_as_of(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``match``: the latest candidate with the same keys at or before the row's `time_col`.

    The match is a struct of the time and the candidate's other columns, which also break ties, or
    null if there is none. With `strict`, the candidate must be strictly earlier. Both sides are
    unioned and scanned in time order, which avoids a per-key Cartesian product.
    """
    match = F.struct(
        time_col,
        *(name for name in candidates.columns if name not in (*keys, time_col)),
    )
    candidate_events = candidates.select(
        *keys, time_col, match.alias("_offer"), F.lit(strict).alias("_after")
    )
    events = df.withColumn("_after", F.lit(not strict)).unionByName(
        candidate_events, True
    )
    matched = OrderedBlocks(events, keys, [time_col, "_after"]).scan(
        events, match=MaxBefore("_offer")
    )
    return matched.filter(F.isnull("_offer")).select(*df.columns, "match")


def join_covering_as_of(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str,
) -> DataFrame:
    """Apply `join_as_of` to the `intervals` whose [``low``, ``high``] range contains `value_col`.

    Only matched rows are returned, deduplicated. Each interval is expanded into its first and last
    aligned bin of each power-of-two size, which together cover it, and each row probes the one bin
    of each size that contains its value. Cost is thus logarithmic in the longest interval's length.
    """
    low = F.col("low")
    high = F.col("high")
    bin_size = F.col("_size")
    intervals = materialize(intervals.filter(low <= high))
    max_length = intervals.agg(F.max(high - low + 1)).first()[0] or 1
    bin_sizes = F.explode(
        array_literal((2**n for n in range(max_length.bit_length())), "long")
    )
    first_bin = F.ceil(low / bin_size)
    last_bin = F.floor((high + 1) / bin_size) - 1
    boundary_bins = F.when(
        first_bin <= last_bin, F.array_distinct(F.array(first_bin, last_bin))
    )
    bins = intervals.withColumn("_size", bin_sizes).withColumn(
        "_cell", F.explode(boundary_bins)
    )
    probes = df.withColumn("_size", bin_sizes).withColumn(
        "_cell", F.floor(F.col(value_col) / bin_size)
    )
    matched = join_as_of(probes, bins, [*keys, "_size", "_cell"], time_col).dropna(
        subset="match"
    )
    return matched.groupBy(*df.columns).agg(F.max("match").alias("match"))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the value's in-memory size in a Spark row, in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_bytes(element, data_type.elementType)
        )
        return (
            F.zeroifnull(F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x))
            + 2 * _FIELD_BYTES
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + _FIELD_BYTES
    if isinstance(data_type, AtomicType):
        return F.lit(_FIELD_BYTES)
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}")
