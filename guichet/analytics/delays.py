"""Ingestion delay between ticket creation and arrival in the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import parse_iso_timestamp, micros_between, utc_date
from guichet.operators.percentiles import exact_percentiles
from guichet.operators.tickets import parse
from guichet.storage import materialize

QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)
# A KLL sketch of this size has a rank error below 0.015% with 99% confidence.
_SKETCH_SIZE = 20_000
# Number of tasks used to merge each partition's sketches.
_MERGE_TASKS = 256


def with_delay(messages: DataFrame) -> DataFrame:
    """Add ``delay_us``: negative if the producer clock is ahead, null if a timestamp is missing."""
    created_ts = parse_iso_timestamp(F.col("created_at"))
    return parse(messages, ["created_at"]).withColumn(
        "delay_us", micros_between(created_ts, "msg_ts")
    )


def compute_daily_percentiles(messages: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum delay per day."""
    delay = F.col("delay_us")
    delays = materialize(
        with_delay(messages).select(utc_date("msg_ts").alias("jour"), delay)
    )
    delays = delays.filter(delay.isNotNull())
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    daily_stats = delays.groupBy("jour").agg(
        F.count("*").alias("nb_tickets"),
        F.max(delay).alias("max_us"),
        F.count_if(delay < 0).alias("nb_negative"),
    )
    report = daily_stats.join(
        exact_percentiles(delays, ["jour"], "delay_us", percentiles), "jour"
    )
    return report.select("jour", "nb_tickets", *percentiles, "max_us", "nb_negative")


def estimate_delay_quantiles(
    messages: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate delay quantiles per partition and overall (rows with a null partition).

    KLL sketches are built in one pass and merged in stages, so no single task receives all of a
    hot partition's sketches. They store 64-bit integers losslessly, so every quantile is an
    observed delay.
    """
    sketches = (
        with_delay(messages)
        .groupBy("msg_partition", F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.count("delay_us").alias("nb_tickets"),
            F.kll_sketch_agg_bigint("delay_us", _SKETCH_SIZE).alias("sketch"),
        )
        .filter(F.col("nb_tickets") > 0)
        .rollup("msg_partition")
        .agg(
            F.sum("nb_tickets").alias("nb_tickets"),
            F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        F.struct(
            F.lit(rank).alias("per_mille"),
            "nb_tickets",
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank / 1000)).alias(
                "delay_us"
            ),
        )
        for rank in per_mille
    ]
    return sketches.select("msg_partition", F.inline(F.array(*quantiles)))
