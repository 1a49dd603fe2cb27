"""Predicates on message offsets, built from per-partition bounds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from guichet.functions.literals import array_literal

# Maps partition to offset. Its size scales with the partition count, not the data volume.
Offsets = Mapping[int, int]

# Use an array indexed by partition if it needs at most this many slots per value.
_MAX_ARRAY_SPARSITY = 16


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up the value for the row's partition, returning null if there is none."""
    if not values:
        return F.lit(None).cast("bigint")
    if min(values) >= 0 and max(values) < _MAX_ARRAY_SPARSITY * len(values):
        # Array indexing is O(1), whereas a map lookup scans the keys linearly.
        lookup_array = array_literal(map(values.get, range(max(values) + 1)), "bigint")
        return F.get(lookup_array, F.col("msg_partition"))
    lookup_map = F.map_from_arrays(
        array_literal(values.keys(), "int"), array_literal(values.values(), "bigint")
    )
    return lookup_map[F.col("msg_partition")]


def at_or_after(start_offsets: Offsets) -> Column:
    """Match messages at or after the start offsets. Unlisted partitions are not filtered."""
    return _offset_bound_predicate(start_offsets, ">=")


def before(end_offsets: Offsets) -> Column:
    """Match messages before the end offsets. Unlisted partitions are not filtered."""
    return _offset_bound_predicate(end_offsets, "<")


def in_offset_ranges(offset_ranges: Mapping[int, range]) -> Column:
    """Match messages within the offset ranges. Unlisted partitions are excluded."""
    predicates = {
        partition: f"msg_offset >= {offsets.start} AND msg_offset < {offsets.stop}"
        for partition, offsets in offset_ranges.items()
    }
    return _build_partition_predicate(predicates, otherwise="false")


def _offset_bound_predicate(bounds: Offsets, operator: str) -> Column:
    predicates = {
        partition: f"msg_offset {operator} {bound}"
        for partition, bound in bounds.items()
    }
    return _build_partition_predicate(predicates, otherwise="true")


def _build_partition_predicate(predicates: Mapping[int, str], otherwise: str) -> Column:
    """Combine per-partition SQL predicates into a binary search on the row's partition.

    Each row needs only a logarithmic number of comparisons. All are simple comparisons with
    literals, so they can be pushed down to a Parquet scan and checked against its statistics.
    """

    def build_search_expr(lower_bound: int | None, boundaries: Sequence[int]) -> str:
        if not boundaries:
            return predicates.get(lower_bound, otherwise)
        mid = len(boundaries) // 2
        pivot = boundaries[mid]
        left = build_search_expr(lower_bound, boundaries[:mid])
        right = build_search_expr(pivot, boundaries[mid + 1 :])
        return f"(msg_partition < {pivot} AND {left} OR msg_partition >= {pivot} AND {right})"

    return F.expr(
        build_search_expr(
            None, sorted({*predicates, *(partition + 1 for partition in predicates)})
        )
    )
