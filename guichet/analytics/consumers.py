"""Consumer group metrics: lag, commit latency and offset rewinds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from guichet.operators.joins import Lookup, join_as_of
from guichet.operators.ordered import MinBefore, OrderedBlocks, Previous, RunningSum
from guichet.sources.commits import current_positions
from guichet.storage import materialize

_GROUP_PARTITION_KEY = ("group_id", "topic", "msg_partition")


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count unread messages for each consumer group and partition of its topics."""
    committed_offsets = Lookup(current_positions(commits), _GROUP_PARTITION_KEY)
    is_unread = F.isnull("next_offset") | (F.col("msg_offset") >= F.col("next_offset"))
    return (
        committed_offsets.attach_to(
            _join_consumer_groups(messages, committed_offsets.table)
        )
        .groupBy(*_GROUP_PARTITION_KEY, "next_offset")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count_if(is_unread).alias("nb_unread"),
            F.min(F.when(is_unread, F.col("msg_ts"))).alias("oldest_unread"),
        )
    )


def compute_commit_latency(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute commit latency per consumer group, topic and send date.

    Latency is the time from sending a message to the first commit past its offset. In every group,
    messages between two adjacent committed offsets are committed together, so they are
    pre-aggregated into ranges. Ranges and commits are then sorted by descending offset, so the
    first commit past a range is a running minimum of commit times.
    """
    offset_ranges = _join_consumer_groups(
        _summarize_offset_ranges(messages, commits), commits
    ).withColumn("is_commit", F.lit(False))
    first_commits = commits.groupBy(
        *_GROUP_PARTITION_KEY, (-F.col("next_offset")).alias("place")
    ).agg(F.lit(True).alias("is_commit"), F.min("committed_at").alias("committed_at"))
    events = offset_ranges.unionByName(first_commits, allowMissingColumns=True)
    by_offset_desc = OrderedBlocks(events, _GROUP_PARTITION_KEY, ["place", "is_commit"])
    is_committed = F.isnotnull("done_at")
    total_latency = F.sum(
        _decimal_micros("done_at") * F.col("nb_timed") - F.col("sum_sent")
    ).cast("double")
    mean_latency = F.try_divide(
        total_latency, F.sum(F.when(is_committed, F.col("nb_timed")))
    )
    max_latency = F.max(micros_between("first_sent", "done_at"))
    return (
        by_offset_desc.scan(events, done_at=MinBefore("committed_at"))
        .filter(~F.col("is_commit"))
        .groupBy("group_id", "topic", "jour")
        .agg(
            F.sum("size").alias("nb_messages"),
            F.sum(F.when(is_committed, F.col("size")).otherwise(0)).alias("nb_done"),
            (mean_latency / MICROS_PER_SECOND).alias("mean_wait_s"),
            (max_latency / MICROS_PER_SECOND).alias("max_wait_s"),
        )
    )


def find_offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset and count the replayed messages.

    The count is the difference between the cumulative message counts at the two offsets, so it
    excludes offset gaps and its cost does not depend on the rewind length.
    """
    deduped_commits = commits.groupBy(*_GROUP_PARTITION_KEY, "committed_at").agg(
        F.max("next_offset").alias("to_offset")
    )
    by_commit_time = OrderedBlocks(commits, _GROUP_PARTITION_KEY, ["committed_at"])
    offset_changes = by_commit_time.scan(
        deduped_commits, from_offset=Previous("to_offset")
    )
    rewinds = materialize(
        offset_changes.filter(F.col("to_offset") < F.col("from_offset"))
    )

    signed_offsets = F.stack(F.lit(2), "to_offset", F.lit(-1), "from_offset", F.lit(1))
    rewind_bounds = rewinds.select(
        "*", signed_offsets.alias("msg_offset", "sign"), F.lit(0).alias("held")
    )
    message_offsets = messages.select(
        "topic", "msg_partition", "msg_offset", F.lit(1).alias("held")
    )
    events = rewind_bounds.unionByName(message_offsets, allowMissingColumns=True)
    by_offset = OrderedBlocks(
        message_offsets, ["topic", "msg_partition"], ["msg_offset", "held"]
    )
    return (
        by_offset.scan(events, nb_below=RunningSum("held"))
        .filter(F.col("held") == 0)
        .groupBy(*_GROUP_PARTITION_KEY, "committed_at", "from_offset", "to_offset")
        .agg(F.sum(F.col("sign") * F.col("nb_below")).alias("nb_read_again"))
    )


def _summarize_offset_ranges(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate messages by day and offset range, splitting at offsets committed by any group."""
    partition_cols = ["topic", "msg_partition"]
    boundaries = commits.select(
        *partition_cols, F.col("next_offset").alias("msg_offset")
    ).distinct()
    with_range = join_as_of(
        messages.select(*partition_cols, "msg_offset", "msg_ts"),
        boundaries,
        partition_cols,
        "msg_offset",
    )
    summaries = with_range.groupBy(
        *partition_cols, "match", utc_date("msg_ts").alias("jour")
    ).agg(
        (-F.max("msg_offset")).alias("place"),
        F.count("*").alias("size"),
        F.count("msg_ts").alias("nb_timed"),
        F.sum(_decimal_micros("msg_ts")).alias("sum_sent"),
        F.min("msg_ts").alias("first_sent"),
    )
    return materialize(summaries.drop("match"))


def _decimal_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds, as a decimal so sums don't overflow or round."""
    return F.unix_micros(timestamp_col).cast("decimal(28, 0)")


def _join_consumer_groups(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Join each message to every consumer group that reads its topic."""
    subscriptions = Lookup(commits.select("group_id", "topic").distinct(), ["topic"])
    return subscriptions.attach_to(messages, "inner")
