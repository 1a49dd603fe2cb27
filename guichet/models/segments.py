"""Segment clients by request type and urgency."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.priorities import is_urgent
from guichet.functions.routing import KNOWN_TYPES
from guichet.operators.tickets import filter_not_null
from guichet.storage import materialize

_MAX_FIT_ATTEMPTS = 10


def compute_client_shares(tickets: DataFrame) -> DataFrame:
    """Compute the fraction of each client's tickets of each routed type, and the urgent fraction."""
    conditions = {name: F.col("type_demande") == name for name in KNOWN_TYPES}
    conditions["urgent"] = is_urgent()
    shares = [
        (F.count_if(condition) / F.count("*")).alias(f"share_{name}")
        for name, condition in conditions.items()
    ]
    return filter_not_null(tickets, "client_id").groupBy("client_id").agg(*shares)


def cluster_clients(
    tickets: DataFrame, nb_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return the output of `compute_client_shares` with a zero-based k-means ``segment_id``.

    Most clients have few tickets, so many have identical feature vectors. K-means is fitted on the
    distinct vectors weighted by client count, which gives the same centroids at much lower cost.
    """
    clients = materialize(compute_client_shares(tickets))
    share_cols = clients.columns[1:]
    features = array_to_vector(F.array(*share_cols))
    points = materialize(clients.groupBy(*share_cols).count())
    nb_points = points.count()
    if nb_points < 2:
        return clients.withColumn("segment_id", F.lit(0))
    model = _fit_kmeans(
        points.withColumn("features", features), min(nb_segments, nb_points), seed
    )
    return model.transform(clients.withColumn("features", features)).drop("features")


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed in the rare case that a cluster ends up empty."""
    estimator = KMeans(
        k=k, weightCol="count", predictionCol="segment_id", maxIter=100, tol=1e-3
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"K-means left one of {k} segments empty in {_MAX_FIT_ATTEMPTS} attempts"
    )
