"""Restatements of previously reported daily counts caused by late tickets and corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.times import utc_date
from guichet.operators.tickets import enrich, filter_not_null, parse
from guichet.schemas import TICKET_KEY, SEND_ORDER


def compute_team_count_restatements(messages: DataFrame) -> DataFrame:
    """Compute the ticket count changes at each daily close, by creation date and team.

    A ticket belongs to the team of its latest message as of the close. Tickets with a null key or
    creation time are excluded. Retries are deduplicated to one row per ticket and day before any
    window function runs, and a close never generates rows for the tickets it did not change.
    """
    tickets = enrich(parse(messages, [*TICKET_KEY, "type_demande"]))
    date_cols = utc_date("created_at_ts").alias("jour"), utc_date("msg_ts").alias(
        "closed_on"
    )
    daily_states = (
        filter_not_null(tickets, *TICKET_KEY, "created_at_ts")
        .groupBy(*TICKET_KEY, *date_cols)
        .agg(
            F.max(F.struct(*SEND_ORDER, "equipe_support"))["equipe_support"].alias(
                "team"
            )
        )
        .withColumn(
            "left",
            F.lag("team").over(Window.partitionBy(*TICKET_KEY).orderBy("closed_on")),
        )
    )
    team = F.col("team")
    previous_team = F.col("left")
    affected_team = F.col("equipe_support")
    net_change = F.col("nb_new") + F.col("nb_moved_in") - F.col("nb_moved_out")
    close_window = Window.partitionBy("jour", "equipe_support").orderBy("closed_on")
    return (
        daily_states.filter(~team.eqNullSafe(previous_team))
        .withColumn(
            "equipe_support", F.explode(F.array_compact(F.array(team, previous_team)))
        )
        .groupBy("closed_on", "jour", "equipe_support")
        .agg(
            F.count_if(previous_team.isNull()).alias("nb_new"),
            F.count_if(affected_team != previous_team).alias("nb_moved_in"),
            F.count_if(affected_team == previous_team).alias("nb_moved_out"),
        )
        .withColumn("nb_tickets", F.sum(net_change).over(close_window))
    )
