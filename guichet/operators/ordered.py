"""Exact window calculations over groups that are too large for one task.

A plain window sends each group to a single task, which fails on skewed keys such as a team, a
broker partition or a client with a third of all rows. `OrderedBlocks` range-partitions the rows
into blocks of similar size instead. Each calculation runs within a block, and a table with one
summary row per block carries its value across block boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    TimestampType,
)

from guichet.functions.literals import array_literal
from guichet.session import shuffle_partitions

# Limit the size of the collected sample and of the broadcast (two summaries per block).
MAX_BLOCKS = 2**14
SAMPLES_PER_BLOCK = 8
BLOCKS_PER_SHUFFLE_PARTITION = 4
# Limit the amount of data shuffled during sampling.
SAMPLES_PER_TASK = 256

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

# A row's sort key: its group hash, followed by its order columns as integers.
Position = tuple[int | None, ...]


class Scan(ABC):
    """A window calculation over an ordered group that can be computed block by block."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the partial result using only the rows in the current block."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Return the per-block aggregate that other blocks depend on."""

    @abstractmethod
    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return the contribution of the group's other blocks to the current block."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Return the final result. `carry` is null when no other block contributes."""


class RunningSum(Scan):
    """Cumulative sum up to and including the current row. Nulls count as 0."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window.rowsBetween(_FIRST, 0))

    def summary(self, position):
        return F.sum(self.value)

    def carry(self, summary, block_window):
        return F.sum(summary).over(block_window.rowsBetween(_FIRST, -1))

    def combine(self, partial, carry):
        return F.zeroifnull(partial) + F.zeroifnull(carry)


class RowNumber(RunningSum):
    """One-based row number within the group, as a 64-bit integer."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupSum(RunningSum):
    """Sum over the whole group."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window.rowsBetween(_FIRST, _LAST))

    def carry(self, summary, block_window):
        return F.sum(summary).over(
            block_window.rowsBetween(_FIRST, _LAST)
        ) - F.zeroifnull(summary)


class MaxBefore(Scan):
    """Maximum value over all preceding rows."""

    def within(self, row_window):
        return F.max(self.value).over(row_window.rowsBetween(_FIRST, -1))

    def summary(self, position):
        return F.max(self.value)

    def carry(self, summary, block_window):
        return F.max(summary).over(block_window.rowsBetween(_FIRST, -1))

    def combine(self, partial, carry):
        return F.greatest(partial, carry)


class MinBefore(Scan):
    """Minimum value over all preceding rows."""

    def within(self, row_window):
        return F.min(self.value).over(row_window.rowsBetween(_FIRST, -1))

    def summary(self, position):
        return F.min(self.value)

    def carry(self, summary, block_window):
        return F.min(summary).over(block_window.rowsBetween(_FIRST, -1))

    def combine(self, partial, carry):
        return F.least(partial, carry)


class Previous(Scan):
    """Value from the previous row (lag); null for a group's first row."""

    def within(self, row_window):
        return F.lag(F.struct(self.value.alias("value"))).over(row_window)

    def summary(self, position):
        return F.max_by(self.value, position)

    def carry(self, summary, block_window):
        return F.lag(summary).over(block_window)

    def combine(self, partial, carry):
        return F.when(partial.isNull(), carry).otherwise(partial["value"])


class Next(Previous):
    """Value from the next row (lead); null for a group's last row."""

    def within(self, row_window):
        return F.lead(F.struct(self.value.alias("value"))).over(row_window)

    def summary(self, position):
        return F.min_by(self.value, position)

    def carry(self, summary, block_window):
        return F.lead(summary).over(block_window)


class OrderedBlocks:
    """Range partitioning of ordered groups into blocks, with boundaries sampled from `df`.

    The `order_by` columns must be integers, booleans, dates or timestamps. They sort ascending with
    nulls first; negate a column to sort descending. Rows that tie on all of them share a block,
    so aggregate duplicates first or add a tiebreaker column.

    The sample affects only load balancing, never the result. It may therefore come from a cheaper
    DataFrame than the one scanned, such as the input to an aggregation. The boundaries are
    literals in the query plan, so block assignment is deterministic across task retries.
    """

    BLOCK = "_block"

    def __init__(self, df: DataFrame, group: Sequence[str], order_by: Sequence[str]):
        self._group = list(group)
        self._order = list(order_by)
        self._group_hash = F.xxhash64(*group) if group else F.lit(0).cast("bigint")
        self._coordinates = [
            self._group_hash,
            *(
                _to_sortable_long(F.col(name), df.schema[name].dataType)
                for name in order_by
            ),
        ]
        self._cuts = _select_boundaries(self._sample(df))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `BLOCK` column, which is non-decreasing in each group's sort order."""
        block = F.col(self.BLOCK)
        df = df.withColumns(
            {"_position": F.array(*self._coordinates), self.BLOCK: F.lit(0)}
        )
        # Binary search over the boundaries, with one projection per level of the search tree.
        stride = len(self._cuts) + 1
        while stride > 1:
            pivots = array_literal(
                self._cuts[stride // 2 - 1 :: stride], "array<bigint>"
            )
            branch_bit = F.when(F.col("_position") >= pivots[block], 1).otherwise(0)
            df = df.withColumn(self.BLOCK, block * 2 + branch_bit)
            stride //= 2
        return df.drop("_position")

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per calculation, named after its keyword argument.

        An existing `BLOCK` column is reused, so a second scan avoids another shuffle.
        """
        columns = df.columns
        if self.BLOCK not in columns:
            df = self.assign(df)
        row_window = Window.partitionBy(*self._group, self.BLOCK).orderBy(*self._order)
        partial_results = df.withColumns(
            {f"_within_{name}": scan.within(row_window) for name, scan in scans.items()}
        )
        joined = partial_results.join(
            F.broadcast(self._carries(df, scans)),
            self._block_key() == F.col("_key"),
            "left",
        )
        result_cols = [
            scan.combine(F.col(f"_within_{name}"), F.col(f"_carry_{name}")).alias(name)
            for name, scan in scans.items()
        ]
        return joined.select(*columns, *result_cols)

    def _block_key(self) -> Column:
        """Return the group and block columns as a struct, for use as a null-safe join key."""
        return F.struct(*self._group, self.BLOCK)

    def _carries(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each block's carry values. Only groups containing a boundary can span blocks."""
        split_hashes = ", ".join(
            f"{h}L" for h in sorted({bound[0] for bound in self._cuts})
        )
        position = (
            F.col(self._order[0]) if len(self._order) == 1 else F.struct(*self._order)
        )
        block_window = Window.partitionBy(*self._group).orderBy(self.BLOCK)
        summaries = (
            df.withColumn("_group_hash", self._group_hash)
            .filter(f"_group_hash IN ({split_hashes or 'NULL'})")
            .groupBy(*self._group, self.BLOCK)
            .agg(
                *(
                    scan.summary(position).alias(f"_carry_{name}")
                    for name, scan in scans.items()
                )
            )
        )
        return summaries.select(
            self._block_key().alias("_key"),
            *(
                scan.carry(F.col(f"_carry_{name}"), block_window).alias(
                    f"_carry_{name}"
                )
                for name, scan in scans.items()
            ),
        )

    def _sample(self, df: DataFrame) -> list[Position]:
        """Collect a bounded sample of sort keys in one pass, without counting the rows.

        Each task hashes its sort keys into a subset of a fixed number of bins, and each bin keeps
        the key with the smallest hash. An input with few tasks therefore yields a small sample
        and few blocks.
        """
        nb_partitions = shuffle_partitions(df.sparkSession)
        nb_bins = SAMPLES_PER_BLOCK * min(
            MAX_BLOCKS, BLOCKS_PER_SHUFFLE_PARTITION * nb_partitions
        )
        key_hash = F.xxhash64(*self._coordinates)
        first_bin = F.spark_partition_id().cast("long") * SAMPLES_PER_TASK
        bin_id = (first_bin + F.pmod(key_hash, F.lit(SAMPLES_PER_TASK))) % nb_bins
        sample = (
            df.select(*self._group, *self._order)
            .groupBy(bin_id.alias("_bin"))
            .agg(*(F.min_by(sort_col, key_hash) for sort_col in self._coordinates))
            .drop("_bin")
        )
        return [tuple(row) for row in sample.collect()]


def _select_boundaries(sample: list[Position]) -> list[Position]:
    """Return 2**k - 1 evenly spaced sort keys from the sample, in ascending order."""
    sorted_sample = sorted(sample, key=_nulls_first_key)
    nb_blocks = 1 << (max(0, len(sample) - 1) // SAMPLES_PER_BLOCK).bit_length()
    return [sorted_sample[len(sample) * i // nb_blocks] for i in range(1, nb_blocks)]


def _nulls_first_key(position: Position) -> list[tuple[bool, int]]:
    return [(value is not None, value or 0) for value in position]


def _to_sortable_long(column: Column, data_type: DataType) -> Column:
    """Convert the column to a 64-bit integer, preserving its sort order."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("bigint")
    if isinstance(data_type, (IntegralType, BooleanType)):
        return column.cast("bigint")
    raise TypeError(
        f"Cannot cut blocks along a column of type {data_type.simpleString()}"
    )
