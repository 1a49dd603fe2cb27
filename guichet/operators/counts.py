"""Ticket count aggregations. Grouping keys are not normalised, and nulls form their own group."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.times import parse_iso_timestamp, utc_date

TOP_CLIENTS = 10


def count_by(tickets: DataFrame, *keys: Column | str) -> DataFrame:
    return tickets.groupBy(*keys).agg(F.count("*").alias("nb_tickets"))


def count_by_day(tickets: DataFrame, strict: bool = False) -> DataFrame:
    """Count tickets per UTC day, using ``created_at_ts`` if present and ``created_at`` otherwise.

    An unparseable ``created_at`` is counted under a null day, or fails the job if `strict` is set.
    """
    if "created_at_ts" in tickets.columns:
        return count_by(tickets, utc_date("created_at_ts").alias("jour"))
    raw_timestamp = F.col("created_at")
    timestamp = parse_iso_timestamp(raw_timestamp)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("Unreadable creation time: "), raw_timestamp)
        )
        timestamp = F.coalesce(
            timestamp, F.when(raw_timestamp.isNotNull(), parse_error)
        )
    return count_by(tickets, utc_date(timestamp).alias("jour"))


def client_ranking_order() -> list[Column]:
    """Return the sort order for client rankings: count descending, then id ascending, nulls last."""
    return [F.desc("nb_tickets"), F.asc_nulls_last("client_id")]


def get_top_clients(tickets: DataFrame, size: int = TOP_CLIENTS) -> DataFrame:
    return count_by(tickets, "client_id").orderBy(*client_ranking_order()).limit(size)


def build_standard_reports(
    tickets: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    """Build the five count reports from enriched tickets. On Parquet, each reads a single column."""
    return {
        "type": count_by(tickets, "type_demande"),
        "priority": count_by(tickets, "priorite"),
        "team": count_by(tickets, "equipe_support"),
        "day": count_by_day(tickets, strict),
        "top_clients": get_top_clients(tickets),
    }


def mode_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the smallest value."""
    counts = count_by(df.filter(F.isnotnull(value_col)), group_col, value_col)
    mode = F.min(F.struct(-F.col("nb_tickets"), value_col))[value_col]
    return counts.groupBy(group_col).agg(mode.alias(value_col))


def find_frequent_values(df: DataFrame, value_col: str, share: float) -> DataFrame:
    """Return values found in at least `share` of rows, with ``nb_tickets`` and ``total_tickets``."""
    counts = count_by(df, value_col)
    total = counts.agg(F.sum("nb_tickets")).scalar()
    is_frequent = F.col("nb_tickets") / F.col("total_tickets") >= share
    return counts.withColumn("total_tickets", total).filter(is_frequent)


def combine_counts(**tables: DataFrame) -> DataFrame:
    """Merge count tables with the same keys into one column each, filling missing groups with 0."""
    renamed = [
        table.withColumnRenamed("nb_tickets", name) for name, table in tables.items()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), renamed)
    keys = [name for name in unioned.columns if name not in tables]
    return unioned.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in tables)
    )


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Divide a count by its group total. Intended for aggregated data with few rows per group."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `size` rows of each group, with a one-based rank in `rank_col`.

    Spark applies the limit in every task before the shuffle (for sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= size)
