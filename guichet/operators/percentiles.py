"""Exact percentiles of large groups, without a full sort of each group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.operators.joins import Lookup
from guichet.operators.ordered import OrderedBlocks


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with a column per percentile (nearest rank, no interpolation).

    The input is read three times: to split each group's values into blocks, to count the rows per
    block, and to sort only the blocks that contain a target rank. `value_col` must have no nulls.
    """
    blocks = OrderedBlocks(df, group, [value_col])
    keys = [*group, blocks.BLOCK]
    with_blocks = blocks.assign(df.select(*group, value_col))

    def nearest_rank(percent: int) -> Column:
        return F.expr(f"(_total * {percent:d} + 99) div 100")

    group_window = Window.partitionBy(*group)
    nb_rows = F.col("count")
    nb_preceding = F.col("_below")
    block_counts = (
        with_blocks.groupBy(*keys)
        .count()
        .withColumn("_total", F.sum(nb_rows).over(group_window))
        .withColumn(
            "_below", F.sum(nb_rows).over(group_window.orderBy(blocks.BLOCK)) - nb_rows
        )
    )
    ranks = F.array(*map(nearest_rank, percentiles.values()))
    has_rank = F.exists(
        ranks, lambda rank: rank.between(nb_preceding + 1, nb_preceding + nb_rows)
    )
    # Wrap the join key in a struct so that null group keys match.
    join_key = F.struct(*keys).alias("_key")
    lookup = Lookup(
        block_counts.filter(has_rank).select(join_key, "_total", "_below"), ["_key"]
    )

    candidates = lookup.attach_to(with_blocks.select("*", join_key), "inner")
    value_counts = candidates.groupBy(*keys, "_total", "_below", value_col).count()
    running_count = nb_preceding + F.sum(nb_rows).over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    percentile_cols = [
        F.min(
            F.when(F.col("_reached") >= nearest_rank(percent), F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        value_counts.withColumn("_reached", running_count)
        .groupBy(*group)
        .agg(*percentile_cols)
    )
