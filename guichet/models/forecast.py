"""Forecast daily ticket volume per team."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.analytics.workload import TEAM_COL, count_daily_team_tickets
from guichet.operators.tickets import filter_not_null

_BASELINE_WEEKS = 4
# Counts over this many median absolute deviations above the weekday median are treated as incidents.
_OUTLIER_DEVIATIONS = 3


def forecast_team_tickets(
    tickets: DataFrame, cutoff: date, horizon_days: int = 14, history_weeks: int = 12
) -> DataFrame:
    """Return forecast, actual and four-week baseline counts for `horizon_days` from `cutoff`.

    The forecast extrapolates the linear trend of each team's weekly totals and applies day-of-week
    seasonality. Outliers are capped first so that past incidents do not inflate the forecast.
    Only days before the cutoff are used for fitting; a day without tickets counts as 0.
    """
    day = F.col("day")
    week = F.floor(F.col("day") / 7)
    nb_tickets = F.col("nb_tickets")
    team_window = Window.partitionBy(TEAM_COL)
    weekday_window = Window.partitionBy(TEAM_COL, F.pmod(day, F.lit(7)))

    in_history = week.between(-history_weeks, -1)
    # Exclude days before the first ticket, as leading zeros would create a spurious upward trend.
    has_started = day >= F.min(F.when(in_history & (nb_tickets > 0), day)).over(
        team_window
    )
    observed = F.col("past")
    median = F.col("typical")
    capped = F.col("usual")
    deviation = F.greatest(
        F.percentile(F.abs(observed - median), 0.5).over(weekday_window), F.lit(1)
    )
    upper_bound = median + _OUTLIER_DEVIATIONS * deviation

    mean = F.avg(capped).over(team_window)
    centered_week = week - F.regr_avgx(capped, week).over(team_window)
    # Shrink the slope for short histories, where it is mostly noise.
    trend_weight = (F.count(capped).over(team_window) / (7 * history_weeks)) ** 2
    level = (
        mean
        + trend_weight
        * F.zeroifnull(F.regr_slope(capped, week).over(team_window))
        * centered_week
    )
    weekday_factor = F.coalesce(
        F.try_divide(F.avg(capped).over(weekday_window), mean), F.lit(1.0)
    )
    baseline = F.avg(F.when(week.between(-_BASELINE_WEEKS, -1), nb_tickets)).over(
        weekday_window
    )
    return (
        _build_date_spine(
            tickets,
            cutoff,
            range(-7 * max(history_weeks, _BASELINE_WEEKS), horizon_days),
        )
        .withColumn("past", F.when(in_history & has_started, nb_tickets))
        .withColumn("typical", F.percentile(observed, 0.5).over(weekday_window))
        .withColumn(
            "usual", F.when(observed.isNotNull(), F.least(observed, upper_bound))
        )
        .select(
            TEAM_COL,
            F.date_add(F.lit(cutoff), day).alias("jour"),
            F.greatest(level * weekday_factor, F.lit(0.0)).alias("forecast_tickets"),
            nb_tickets.alias("actual_tickets"),
            baseline.alias("baseline_tickets"),
        )
        .filter(F.col("jour") >= F.lit(cutoff))
    )


def _build_date_spine(
    tickets: DataFrame, cutoff: date, day_offsets: range
) -> DataFrame:
    """Return zero-filled counts per team and day offset from `cutoff`, for teams seen before it."""
    day = F.col("day")
    entry_in_range = F.when(
        day.between(day_offsets[0], day_offsets[-1]), F.struct(day, "nb_tickets")
    )
    return (
        count_daily_team_tickets(filter_not_null(tickets, TEAM_COL))
        .withColumn("day", F.datediff("jour", F.lit(cutoff)))
        .groupBy(TEAM_COL)
        .agg(
            F.map_from_entries(F.collect_list(entry_in_range)).alias("by_day"),
            F.min(day).alias("since"),
        )
        .filter(F.col("since") < 0)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(day_offsets[0]), F.lit(day_offsets[-1])))
        )
        .select(TEAM_COL, day, F.zeroifnull(F.col("by_day")[day]).alias("nb_tickets"))
    )
