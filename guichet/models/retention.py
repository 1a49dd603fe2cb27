"""Predict which clients will need support again soon."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.times import WEEK, timestamp_literal, to_micros, micros_between
from guichet.operators.tickets import filter_not_null
from guichet.storage import materialize

# Exponential decay time constants, one per activity feature; older tickets carry less weight.
_DECAY_PERIODS = (WEEK, 4 * WEEK)
# Activity level below which a client is considered dormant, regardless of the last ticket's age.
_DORMANT_ACTIVITY = 0.001


def predict_return_probability(
    tickets: DataFrame, cutoff: datetime, horizon: timedelta = 4 * WEEK
) -> DataFrame:
    """Predict each known client's probability of opening a ticket within `horizon` of `cutoff`.

    A logistic regression is trained on the last `horizon` before the cutoff, with activity at the
    start of that period as features and whether the client returned as the label. Tickets created
    at or after the cutoff are excluded.
    """
    created_at = F.col("created_at_ts")
    train_cutoff = timestamp_literal(cutoff - horizon)
    clients = materialize(
        filter_not_null(tickets, "client_id")
        .filter(created_at < timestamp_literal(cutoff))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("nb_tickets"),
            F.min(created_at).alias("first_created"),
            F.max(created_at).alias("last_created"),
            _activity_features(train_cutoff).alias("activity_then"),
            _activity_features(timestamp_literal(cutoff)).alias("activity_now"),
        )
    )
    train_df = clients.filter(F.col("first_created") < train_cutoff).select(
        "activity_then",
        (F.col("last_created") >= train_cutoff).cast("double").alias("label"),
    )
    train_df = train_df.union(_build_prior_examples(tickets))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.withColumn("features", array_to_vector("activity_then"))
    )
    weights = map(float, model.coefficients)
    terms = (F.col("activity_now")[i] * weight for i, weight in enumerate(weights))
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return clients.select(
        "client_id", "nb_tickets", "last_created", score.alias("return_score")
    )


def _activity_features(as_of: Column) -> Column:
    """Return the log of the exponentially decayed ticket count at `as_of` for each decay period."""
    age = micros_between("created_at_ts", as_of)
    decayed_counts = (
        F.sum(F.when(age > 0, F.exp(-age / to_micros(period))))
        for period in _DECAY_PERIODS
    )
    return F.array(
        *(F.log(F.zeroifnull(count) + _DORMANT_ACTIVITY) for count in decayed_counts)
    )


def _build_prior_examples(tickets: DataFrame) -> DataFrame:
    """Build two synthetic examples: an active client who returns and a dormant one who does not.

    They keep the model well defined when the history is too short to contain both labels.
    """
    label = F.col("id").cast("double")
    activity = F.array_repeat(F.log(label + _DORMANT_ACTIVITY), len(_DECAY_PERIODS))
    return tickets.sparkSession.range(2, numPartitions=1).select(activity, label)
