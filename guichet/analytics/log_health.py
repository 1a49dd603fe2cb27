"""Log health checks: partition statistics, skew and data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.offsets import Offsets, lookup_by_partition
from guichet.operators.counts import share_of_group, top_per_group
from guichet.operators.ordered import OrderedBlocks, Previous
from guichet.schemas import MESSAGE_ID
from guichet.sources.logs import require_no_data_loss

_EVENT_NUMBER_PATTERN = r"\Aevent ([0-9]{1,18})\z"


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's offset range, volume, time range and share of its topic."""
    summary = messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("nb_messages"),
        F.count_if(F.isnull("msg_value")).alias("nb_null_values"),
        F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return summary.withColumn("topic_share", share_of_group("nb_messages", "topic"))


def find_hot_keys(messages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each partition's most frequent message keys, with their share of its messages."""
    key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key_text")
    counts = messages.groupBy("msg_partition", key).agg(
        F.count("*").alias("nb_messages")
    )
    totals = counts.groupBy("msg_partition").agg(F.sum("nb_messages").alias("total"))
    non_null_keys = counts.filter(F.isnotnull("key_text"))
    order_by = [F.desc("nb_messages"), "key_text"]
    top_keys = top_per_group(
        non_null_keys, ["msg_partition"], order_by, top_n, "key_rank"
    )
    share = (F.col("nb_messages") / F.col("total")).alias("partition_share")
    return top_keys.join(totals, "msg_partition").select(
        "msg_partition", "key_rank", "key_text", "nb_messages", share
    )


def find_missing_offsets(
    messages: DataFrame, start_offsets: Offsets, strict: bool = False
) -> DataFrame:
    """Find the offset ranges missing from a single topic for a consumer at `start_offsets`.

    A ``hole`` is a gap between two messages. An ``aged_out`` range lies between the start offset
    and the partition's first message; with `strict` set, it raises `DataLossError` instead.
    """
    if strict:
        require_no_data_loss(messages, start_offsets)
    by_offset = OrderedBlocks(messages, ["msg_partition"], ["msg_offset"])
    offset = F.col("msg_offset")
    previous_offset = F.col("previous")
    expected_offset = F.coalesce(
        previous_offset + 1, lookup_by_partition(start_offsets)
    )
    return (
        by_offset.scan(_find_offset_run_bounds(messages), previous=Previous(offset))
        .filter(F.col("starts_run") & (expected_offset < offset))
        .select(
            "msg_partition",
            expected_offset.alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - expected_offset).alias("nb_missing"),
            F.when(previous_offset.isNull(), "aged_out")
            .otherwise("hole")
            .alias("loss_kind"),
        )
    )


def _find_offset_run_bounds(messages: DataFrame) -> DataFrame:
    """Return the first and last offset of each contiguous run within each 64-offset block.

    Each block is encoded as one bitmask, which reduces shuffle size for a log with few gaps.
    """
    offset = F.col("msg_offset")
    bitmask = F.col("held")
    bit = F.col("bit")
    offset_in_block = F.pmod(offset, F.lit(64)).cast("int")
    blocks = messages.groupBy(
        "msg_partition", (offset - offset_in_block).alias("span_start")
    ).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), offset_in_block)
        ).alias("held")
    )

    def is_run_boundary(shifted_mask: Column) -> Column:
        return F.bit_get(bitmask, bit) > F.bit_get(shifted_mask, bit)

    return (
        blocks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .withColumn("starts_run", is_run_boundary(F.shiftleft(bitmask, 1)))
        .filter(F.col("starts_run") | is_run_boundary(F.shiftrightunsigned(bitmask, 1)))
        .select(
            "msg_partition",
            (F.col("span_start") + bit).alias("msg_offset"),
            "starts_run",
        )
    )


def audit_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Count duplicate, reset and skipped sequence numbers in ``event N`` messages per partition."""
    digits = F.regexp_extract(
        F.col("msg_value").cast("string"), _EVENT_NUMBER_PATTERN, 1
    )
    sequence_number = F.col("number")
    delta = F.col("number") - F.col("previous")
    events = messages.select(
        *MESSAGE_ID, F.nullif(digits, F.lit("")).cast("long").alias("number")
    )
    events = events.withColumn("numbered", sequence_number.isNotNull())
    by_offset = OrderedBlocks(events, ["msg_partition", "numbered"], ["msg_offset"])
    return (
        by_offset.scan(events, previous=Previous(sequence_number))
        .groupBy("msg_partition")
        .agg(
            F.count(sequence_number).alias("nb_numbered"),
            F.count_if(sequence_number.isNull()).alias("nb_other"),
            F.count_if(delta == 0).alias("nb_repeats"),
            F.count_if(delta < 0).alias("nb_restarts"),
            F.sum(F.greatest(delta - 1, F.lit(0))).alias("nb_skipped"),
        )
    )
