"""Named queries that train models on a `Dataset`'s archive."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from guichet.models.forecast import forecast_team_tickets
from guichet.models.retention import predict_return_probability
from guichet.models.segments import cluster_clients
from guichet.models.topics import extract_catch_all_topics
from guichet.models.triage import TypeModel, UrgencyModel
from guichet.schemas import TICKET_KEY
from guichet.sources.dataset import Dataset


def classify_request_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the request type of each outbox ticket from its text."""
    dataset = Dataset(spark, data_dir)
    return TypeModel.fit(dataset.archive()).predict(dataset.outbox()).drop("priorite")


def predict_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each outbox ticket is urgent."""
    dataset = Dataset(spark, data_dir)
    scored = UrgencyModel.fit(dataset.archive()).score(dataset.outbox())
    return scored.select(*TICKET_KEY, "priorite", "urgency_score")


def predict_client_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 1, 5, tzinfo=UTC),
) -> DataFrame:
    """Predict each client's probability of opening another ticket within four weeks of `cutoff`."""
    return predict_return_probability(Dataset(spark, data_dir).archive(), cutoff)


def forecast_team_volume(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 19)
) -> DataFrame:
    """Return each team's forecast and actual ticket counts for the two weeks from `cutoff`."""
    return forecast_team_tickets(Dataset(spark, data_dir).archive(), cutoff)


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by request type and urgency."""
    return cluster_clients(Dataset(spark, data_dir).archive())


def discover_request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring topics in catch-all requests as candidates for new routing rules."""
    return extract_catch_all_topics(Dataset(spark, data_dir).archive())
