"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.llm.rows import sort_merge_join
from guichet.llm.skew import HotKeys
from guichet.operators.forests import find_roots
from guichet.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node ID.

    `edges` must have two ``long`` columns. The smallest node of each component is omitted from the
    result. Each iteration assigns every node its smallest lower-ID neighbour as parent and
    contracts the resulting trees. Two iterations at least halve the number of nodes with edges.
    """
    labels = edges.sparkSession.createDataFrame([], "node long, component long").limit(
        0
    )
    edges = edges.toDF("node", "other")
    while True:
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        edges = materialize(edges.filter("node != other").select(*endpoints).distinct())
        if edges.isEmpty():
            return labels
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        roots = find_roots(parents).select("node", F.col("root").alias("component"))
        labels = materialize(merge_labels(labels, roots))
        node_hot_keys = HotKeys(edges, "node")
        other_hot_keys = HotKeys(edges, "other")
        edges = relabel(
            relabel(edges, "node", roots, node_hot_keys), "other", roots, other_hot_keys
        )


def relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their components. Pass `hot_keys` if it may be skewed."""
    lookup = labels.toDF(column, "_label")
    joined = (
        hot_keys.join(df, lookup, "left")
        if hot_keys
        else sort_merge_join(df, lookup, column, "left")
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def merge_labels(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Remap the components in `labels` through `parent_labels`, then union the two."""
    return relabel(
        labels, "component", parent_labels, HotKeys(labels, "component")
    ).unionByName(parent_labels)
