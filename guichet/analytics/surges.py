"""Ticket volume spike detection and peak load. All functions take enriched tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.times import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    MINUTE,
    time_bucket,
    shift_timestamp,
    utc_date,
)
from guichet.operators.counts import count_by, top_per_group
from guichet.operators.joins import Lookup
from guichet.operators.tickets import filter_not_null


def detect_spikes(
    tickets: DataFrame, weeks: int = 4, factor: float = 3, min_tickets: int = 5
) -> DataFrame:
    """Find the hours in which a ticket type's count exceeds `factor` times its baseline.

    The baseline is the mean for the same hour of the week over the previous `weeks` weeks. An hour
    is evaluated only if the data has tickets on the first day of its baseline period.
    """
    dated_tickets = filter_not_null(tickets, "created_at_ts")
    hourly_counts = dated_tickets.groupBy(
        "type_demande", time_bucket("created_at_ts", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("nb_tickets"),
        F.count_distinct("client_id").alias("nb_clients"),
    )
    hour = F.col("hour")
    nb_tickets = F.col("nb_tickets")
    baseline_window = (
        Window.partitionBy("type_demande", F.pmod(hour, F.lit(HOURS_PER_WEEK)))
        .orderBy(hour)
        .rangeBetween(-weeks * HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    spikes = hourly_counts.select(
        "type_demande",
        F.timestamp_seconds(hour * HOUR.seconds).alias("hour_start"),
        nb_tickets,
        (F.zeroifnull(F.sum(nb_tickets).over(baseline_window)) / weeks).alias(
            "baseline"
        ),
        "nb_clients",
    ).filter((nb_tickets >= min_tickets) & (nb_tickets > factor * F.col("baseline")))
    eligible_dates = dated_tickets.select(
        F.date_add(utc_date("created_at_ts"), 7 * weeks).alias("judged")
    )
    return spikes.join(
        eligible_dates.distinct(),
        utc_date("hour_start") == F.col("judged"),
        "left_semi",
    )


def compute_peak_load(tickets: DataFrame, minutes: int = 60) -> DataFrame:
    """Compute the peak load per team and day, and the time it is first reached.

    Load is the ticket count in a sliding window of `minutes` ending at a ticket. Per-minute counts
    prune nearly all minutes of a day. The exact load is computed only for the remaining candidates,
    as a running sum: +1 when a ticket is created and -1 when it leaves the window.
    """
    # Wrap the team in a struct to make the join key null-safe.
    arrivals = filter_not_null(tickets, "created_at_ts").select(
        F.struct("equipe_support").alias("team"),
        time_bucket("created_at_ts", MINUTE).alias("minute"),
        F.col("created_at_ts").alias("at"),
    )
    candidate_minute = F.col("contender")
    change = F.col("change")
    entry_exit_deltas = F.stack(
        F.lit(2), candidate_minute, F.lit(1), candidate_minute - minutes, F.lit(-1)
    )
    boundary_minutes = _find_candidate_minutes(arrivals, minutes).select(
        "*", entry_exit_deltas.alias("minute", "change")
    )
    event_time = F.when(change > 0, F.col("at")).otherwise(
        shift_timestamp("at", minutes * MINUTE)
    )
    running_window = Window.partitionBy("team", candidate_minute).orderBy("peak_at")
    loads = (
        Lookup(boundary_minutes, ["team", "minute"])
        .attach_to(arrivals, "inner")
        .groupBy("team", candidate_minute, "load_before", event_time.alias("peak_at"))
        .agg(
            F.sum(change).alias("net_change"), F.bool_or(change > 0).alias("has_ticket")
        )
        .withColumn(
            "peak_load", F.col("load_before") + F.sum("net_change").over(running_window)
        )
        .filter("has_ticket")
        .select("team.*", utc_date("peak_at").alias("jour"), "peak_load", "peak_at")
    )
    sort_order = [F.desc("peak_load"), "peak_at"]
    return top_per_group(loads, ["equipe_support", "jour"], sort_order, 1, "rank").drop(
        "rank"
    )


def _find_candidate_minutes(arrivals: DataFrame, minutes: int) -> DataFrame:
    """Find the minutes whose upper bound on load reaches the lower bound on that day's peak."""
    minute = F.col("minute")
    day_window = Window.partitionBy("team", "day")

    def to_day_bucket(minute_bucket: Column) -> Column:
        return F.floor(minute_bucket / (DAY // MINUTE))

    def rolling_count(nb_minutes: int) -> Column:
        return F.sum("nb_tickets").over(
            day_window.orderBy(minute).rangeBetween(1 - nb_minutes, 0)
        )

    return (
        count_by(arrivals, "team", "minute")
        # Windows span midnight, so a day's last minutes also count toward the next day.
        .withColumn(
            "day",
            F.explode(
                F.sequence(to_day_bucket(minute), to_day_bucket(minute + minutes))
            ),
        )
        .withColumns(
            {"sure": rolling_count(minutes), "possible": rolling_count(minutes + 1)}
        )
        .filter(F.col("day") == to_day_bucket(minute))
        .withColumn("to_beat", F.max("sure").over(day_window))
        .filter(F.col("possible") >= F.col("to_beat"))
        .withColumn("load_before", F.col("possible") - F.col("nb_tickets"))
        .select("team", minute.alias("contender"), "load_before")
    )
