"""Team workload metrics over time. All functions take enriched tickets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.priorities import PRIORITIES, has_known_priority, priority_level
from guichet.functions.routing import THREE_TEAMS, Routing
from guichet.functions.times import HOURS_PER_WEEK, hour_of_week, utc_date
from guichet.operators.counts import count_by, share_of_group
from guichet.operators.ordered import OrderedBlocks, RowNumber
from guichet.operators.tickets import filter_not_null
from guichet.schemas import MESSAGE_ID
from guichet.storage import materialize

TEAM_COL = "equipe_support"


def _created_date() -> Column:
    return utc_date("created_at_ts").alias("jour")


def count_daily_team_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets per team and UTC day, omitting days on which the team has none."""
    return count_by(
        filter_not_null(tickets, "created_at_ts"), TEAM_COL, _created_date()
    )


def build_counts_cube(tickets: DataFrame) -> DataFrame:
    """Count tickets for all 16 grouping sets of day, type, priority and team.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 (day) to 1 (team). Counts are
    pre-aggregated at the finest grain so that the cube does not expand every ticket 16 times.
    """
    dimensions = ("type_demande", "priorite", TEAM_COL)
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    base_counts = count_by(tickets, _created_date(), *dimensions)
    cube = base_counts.cube("jour", *dimensions).agg(
        rolled_up, F.sum("nb_tickets").alias("nb_tickets")
    )
    return cube.select("rolled_up", "jour", *dimensions, "nb_tickets")


def pivot_by_priority(tickets: DataFrame) -> DataFrame:
    """Count tickets per day and team, with one column per priority and one for all other values."""
    return tickets.groupBy(_created_date(), TEAM_COL).agg(
        *(
            F.count_if(F.col("priorite") == priority).alias(f"nb_{priority}")
            for priority in PRIORITIES
        ),
        F.count_if(~has_known_priority()).alias("nb_other"),
        F.count("*").alias("nb_tickets"),
    )


def compare_routing(
    tickets: DataFrame, alternative: Routing = THREE_TEAMS
) -> DataFrame:
    """Break down each team's daily volume under the `alternative` routing by current team."""
    pair_counts = count_by(
        tickets,
        _created_date(),
        TEAM_COL,
        alternative.destination().alias("support_team"),
    )
    return pair_counts.withColumn(
        "support_team_share", share_of_group("nb_tickets", "jour", "support_team")
    )


def compute_volume_trend(tickets: DataFrame) -> DataFrame:
    """Compute daily counts with a 7-day moving average, week-over-week change and running total.

    The window frames span calendar days, so a day without tickets counts as 0.
    """
    date_window = Window.partitionBy(TEAM_COL).orderBy(F.unix_date("jour"))

    def sum_tickets(start_offset: int, end_offset: int) -> Column:
        return F.sum("nb_tickets").over(
            date_window.rangeBetween(start_offset, end_offset)
        )

    week_ago_count = sum_tickets(-7, -7)
    return count_daily_team_tickets(tickets).withColumns(
        {
            "mean_7d": sum_tickets(-6, 0) / 7,
            "week_change": (F.col("nb_tickets") - week_ago_count) / week_ago_count,
            "running_total": sum_tickets(Window.unboundedPreceding, 0),
        }
    )


def compute_weekly_load_profile(tickets: DataFrame, time_zone: str) -> DataFrame:
    """Count each team's tickets for all 168 local hours of the week. Monday is weekday 1."""
    dated_tickets = filter_not_null(tickets, "created_at_ts")
    hourly_counts = count_by(
        dated_tickets, TEAM_COL, hour_of_week("created_at_ts", time_zone).alias("hour")
    )
    team_profiles = hourly_counts.groupBy(TEAM_COL).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "nb_tickets"))).alias(
            "by_hour"
        ),
        F.sum("nb_tickets").alias("total"),
    )
    hour = F.col("hour")
    nb_tickets = F.zeroifnull(F.col("by_hour")[hour])
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    return team_profiles.withColumn("hour", all_hours).select(
        TEAM_COL,
        (F.floor(hour / 24) + 1).cast("int").alias("local_weekday"),
        (hour % 24).alias("local_hour"),
        nb_tickets.alias("nb_tickets"),
        (nb_tickets / F.col("total")).alias("team_share"),
    )


def build_triage_queue(tickets: DataFrame) -> DataFrame:
    """Rank each team's messages from 1: highest priority first, then oldest (null times last)."""
    ticket_cols = ("ticket_id", "priorite", "created_at_ts")
    queue = materialize(
        tickets.select(*MESSAGE_ID, TEAM_COL, *ticket_cols)
    ).withColumns({"can_wait": -priority_level(), "undated": F.isnull("created_at_ts")})
    ordered_blocks = OrderedBlocks(
        queue, [TEAM_COL], ["can_wait", "undated", "created_at_ts", *MESSAGE_ID]
    )
    ranked = ordered_blocks.scan(queue, queue_position=RowNumber())
    return ranked.select(*MESSAGE_ID, TEAM_COL, "queue_position", *ticket_cols)


def compute_backlog(tickets: DataFrame, capacity: int | None = None) -> DataFrame:
    """Compute the end-of-day backlog if each team handles `capacity` tickets per calendar day.

    Capacity defaults to the team's mean count over days with tickets, rounded up. Unused capacity
    does not carry over, so the backlog is the running balance minus its running minimum.
    """
    team_window = Window.partitionBy(TEAM_COL)
    running_window = team_window.orderBy("jour")
    nb_tickets = F.col("nb_tickets")
    daily_capacity = F.col("capacity")
    balance = F.col("balance")
    effective_capacity = (
        F.ceil(F.avg(nb_tickets).over(team_window))
        if capacity is None
        else F.lit(capacity)
    )
    days_elapsed = F.datediff("jour", F.min("jour").over(team_window)) + 1
    opening_balance = balance - nb_tickets + daily_capacity
    return (
        count_daily_team_tickets(tickets)
        .withColumn("capacity", effective_capacity.cast("long"))
        .withColumn(
            "balance",
            F.sum(nb_tickets).over(running_window) - daily_capacity * days_elapsed,
        )
        .withColumn(
            "backlog",
            balance - F.min(F.least(balance, opening_balance)).over(running_window),
        )
        .drop("balance")
    )
