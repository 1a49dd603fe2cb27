"""Request text analysis and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guichet.functions.priorities import has_known_priority
from guichet.functions.text import normalise_request, words
from guichet.functions.times import utc_week
from guichet.operators.counts import count_by, top_per_group
from guichet.operators.tickets import filter_not_null
from guichet.schemas import MESSAGE_ID


def get_top_requests(tickets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each type's most frequent texts with client counts, ignoring case and spacing."""
    text_counts = (
        tickets.filter(F.col("demande").rlike(r"[^ \t\r\n]"))
        .groupBy("type_demande", normalise_request("demande").alias("request_text"))
        .agg(
            F.count("*").alias("nb_tickets"),
            F.count_distinct("client_id").alias("nb_clients"),
        )
    )
    order_by = [F.desc("nb_tickets"), "request_text"]
    top_requests = top_per_group(
        text_counts, ["type_demande"], order_by, top_n, "request_rank"
    )
    return top_requests.select("type_demande", "request_rank", *text_counts.columns[1:])


def find_trending_words(
    tickets: DataFrame, top_n: int = 10, min_length: int = 4
) -> DataFrame:
    """Return each week's words with the largest week-over-week increase in ticket count.

    A week is skipped if the previous week had no requests, since there is no baseline.
    """
    # Add an empty-string sentinel to every request; its count shows whether a week has a baseline.
    word = F.explode(F.array_distinct(F.array_append(words("demande", min_length), "")))
    is_total = F.col("word") == ""
    valid_tickets = filter_not_null(tickets, "created_at_ts", "demande")
    with_week = valid_tickets.select(
        utc_week("created_at_ts").alias("week_start"), "demande"
    )
    weekly_counts = count_by(with_week.withColumn("word", word), "week_start", "word")

    previous_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly_counts.withColumn(
        "nb_previous", F.zeroifnull(F.sum("nb_tickets").over(previous_week_window))
    )
    delta = F.col("nb_tickets") - F.col("nb_previous")
    candidates = with_previous.filter(is_total | (delta > 0))
    order_by = [is_total.desc(), delta.desc(), "word"]
    has_baseline = F.bool_or(is_total & (F.col("nb_previous") > 0))
    return (
        top_per_group(candidates, ["week_start"], order_by, top_n + 1, "place")
        .withColumn("comparable", has_baseline.over(Window.partitionBy("week_start")))
        .filter(F.col("comparable") & ~is_total)
        .withColumn("word_rank", F.col("place") - 1)
        .select("week_start", "word_rank", "word", "nb_tickets", "nb_previous")
    )


def stratified_sample(
    tickets: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` messages per team and priority; unknown priorities form one class.

    Rows are ordered by a hash of the seed and message ID, so the sample is reproducible.
    """
    strata = ["equipe_support", "priority_class"]
    priority_class = F.when(has_known_priority(), F.col("priorite")).otherwise("other")
    order_by = [F.xxhash64(F.lit(seed), *MESSAGE_ID), *MESSAGE_ID]
    with_priority_class = tickets.withColumn("priority_class", priority_class)
    sampled = top_per_group(with_priority_class, strata, order_by, sample_size, "_draw")
    return sampled.select(*MESSAGE_ID, *strata, "ticket_id", "demande")
