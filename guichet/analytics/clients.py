"""Client activity reports. Tickets with a null client ID are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.priorities import is_urgent
from guichet.functions.sketches import distinct_sketch
from guichet.functions.times import utc_date, utc_month, utc_week
from guichet.operators.counts import (
    TOP_CLIENTS,
    client_ranking_order,
    count_by,
    find_frequent_values,
    mode_per_group,
    top_per_group,
)
from guichet.operators.joins import join_null_safe
from guichet.operators.ordered import GroupSum, OrderedBlocks, RowNumber, RunningSum
from guichet.operators.tickets import filter_not_null


def build_client_profiles(tickets: DataFrame) -> DataFrame:
    """Summarize each client's volume, urgency, active period and most frequent request type."""
    valid_tickets = filter_not_null(tickets, "client_id")
    activity = valid_tickets.groupBy("client_id").agg(
        F.count("*").alias("nb_tickets"),
        F.count_if(is_urgent()).alias("nb_urgent"),
        F.min("created_at_ts").alias("first_created"),
        F.max("created_at_ts").alias("last_created"),
        F.count_distinct(utc_date("created_at_ts")).alias("active_days"),
    )
    main_types = mode_per_group(valid_tickets, "client_id", "type_demande").toDF(
        "client_id", "main_type"
    )
    return activity.join(main_types, "client_id", "left")


def get_monthly_top_clients(tickets: DataFrame, top_n: int = TOP_CLIENTS) -> DataFrame:
    """Return the top clients per team and UTC month, with their share of the team's tickets."""
    group_cols = ["equipe_support", "month_start"]
    valid_tickets = filter_not_null(tickets, "client_id", "created_at_ts")
    valid_tickets = valid_tickets.withColumn("month_start", utc_month("created_at_ts"))
    counts = count_by(valid_tickets, *group_cols, "client_id")
    totals = counts.groupBy(*group_cols).agg(F.sum("nb_tickets").alias("total"))
    top_clients = top_per_group(
        counts, group_cols, client_ranking_order(), top_n, "client_rank"
    )
    return join_null_safe(top_clients, totals, group_cols).select(
        *group_cols,
        "client_rank",
        "client_id",
        "nb_tickets",
        (F.col("nb_tickets") / F.col("total")).alias("team_share"),
    )


def compute_client_concentration(tickets: DataFrame) -> DataFrame:
    """Rank all clients by ticket count and compute the cumulative share at each rank."""
    counts = count_by(filter_not_null(tickets, "client_id"), "client_id")
    counts = counts.withColumn("fewer", -F.col("nb_tickets"))
    ranked = OrderedBlocks(counts, [], ["fewer", "client_id"]).scan(
        counts,
        client_rank=RowNumber(),
        cumulative_tickets=RunningSum("nb_tickets"),
        total=GroupSum("nb_tickets"),
    )
    share = F.col("cumulative_tickets") / F.col("total")
    return ranked.withColumn("cumulative_share", share).drop("fewer", "total")


def compute_cohort_retention(tickets: DataFrame) -> DataFrame:
    """Compute weekly client retention, with cohorts defined by the week of the first ticket."""
    client_weeks = (
        filter_not_null(tickets, "client_id", "created_at_ts")
        .select("client_id", utc_week("created_at_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_id")))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        client_weeks.groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("nb_clients"))
        # Every client is active in the cohort's first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("nb_clients").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("active_share", F.col("nb_clients") / F.col("cohort_size"))
    )


def estimate_distinct_clients(tickets: DataFrame) -> DataFrame:
    """Estimate each team's distinct client count per day, per month and overall.

    Daily HyperLogLog sketches are built once, then merged for the longer periods.
    """
    daily_sketches = (
        filter_not_null(tickets, "client_id", "created_at_ts")
        .groupBy("equipe_support", utc_date("created_at_ts").alias("jour"))
        .agg(
            F.count("*").alias("nb_tickets"),
            distinct_sketch("client_id").alias("sketch"),
        )
    )
    periods = F.create_map(
        *(F.lit("day"), F.col("jour")),
        *(F.lit("month"), F.trunc("jour", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("equipe_support", "grain", "period_start")
        .agg(
            F.sum("nb_tickets").alias("nb_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_clients"),
        )
    )


def find_heavy_hitter_clients(
    tickets: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the clients that account for at least `min_share` of the tickets.

    Each task shuffles one count per client, which is cheap compared with scanning the tickets. A
    sketch would save very little, so ``approx_tickets`` is actually exact.
    """
    heavy_hitters = find_frequent_values(
        filter_not_null(tickets, "client_id"), "client_id", min_share
    )
    return heavy_hitters.withColumnRenamed("nb_tickets", "approx_tickets")
