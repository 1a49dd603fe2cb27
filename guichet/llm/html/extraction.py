"""Main-text extraction using gradient-boosted node scores and joint decoding over the DOM tree.

The model predicts the log odds that a node contains main text. Decoding finds the most likely
labelling under two constraints: a selected node has a selected parent, and a selected element has
a selected child. A long paragraph inside a dropped sidebar is therefore dropped too, and a short
article is not lost just because its container scores poorly.
"""

import functools
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.llm.html.dom import Page
from guichet.llm.html.features import Forest, compute_node_features
from guichet.llm.html.layouts import generate_synthetic_pages
from guichet.llm.kernels import (
    to_list_array,
    apply_text_kernel,
    to_valid_utf8,
    to_struct_array,
)
from guichet.llm.rows import pack_rows, unpack_rows
from guichet.storage import Workspace, cached

MAX_TRAINING_PAGES = 5000
BLOCK_SEPARATOR = "\n\n"

_TRAINING_TASKS = 4


@dataclass(frozen=True)
class Extractor:
    """Boosted trees stored as flat arrays, so a task can score and decode a page in one pass.

    Node n branches to ``children[2n + 1]`` if the feature exceeds its threshold, and to
    ``children[2n]`` otherwise. Leaves point to themselves.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> Self:
        with Workspace(spark) as workspace:
            model.save(workspace.path)
            nodes_df = spark.read.parquet(f"{workspace.path}/data").select(
                "treeID", "nodeData.*"
            )
            nodes = sorted(nodes_df.collect())
        index_by_id = {
            (node.treeID, node.id): index for index, node in enumerate(nodes)
        }
        weights = model.treeWeights
        children = [
            index_by_id.get((node.treeID, child), index)
            for index, node in enumerate(nodes)
            for child in (node.leftChild, node.rightChild)
        ]
        return cls(
            roots=np.array(
                [index_by_id[tree_id, 0] for tree_id in range(len(weights))]
            ),
            features=np.array([max(node.split.featureIndex, 0) for node in nodes]),
            thresholds=np.array(
                [sum(node.split.leftCategoriesOrThreshold) for node in nodes]
            ),
            children=np.array(children),
            log_odds=np.array(
                [2 * weights[node.treeID] * node.prediction for node in nodes]
            ),
            depth=model.getMaxDepth(),
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each column of the feature matrix."""
        columns = np.arange(features.shape[1])
        nodes = np.repeat(self.roots[:, None], len(columns), axis=1)
        offsets = self.features * len(columns)
        for _ in range(self.depth):
            goes_right = features.take(
                offsets.take(nodes) + columns
            ) > self.thresholds.take(nodes)
            nodes = self.children.take(2 * nodes + goes_right)
        return self.log_odds.take(nodes).sum(axis=0)


def train_trees(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    trees: int = 40,
    depth: int = 6,
) -> GBTClassificationModel:
    """Train the node classifier on page ``html`` and main ``text`` in this module's output format.

    Drops pages with a null in either column and samples the `max_pages` with the smallest hashes.
    The result can be saved and loaded like any MLlib model; `Extractor.of` prepares it for
    inference.
    """
    row_hash = F.xxhash64("html", "text")
    sample_df = (
        labelled_df.select("html", "text").dropna().orderBy(row_hash).limit(max_pages)
    )
    # MLlib samples split points by position, so reproducible training needs a fixed row order.
    sample_df = sample_df.repartition(_TRAINING_TASKS, row_hash).sortWithinPartitions(
        row_hash
    )
    schema = "array<struct<values: array<float>, label: double, weight: double>>"
    nodes_df = sample_df.select(
        F.inline(
            apply_text_kernel(
                _build_training_rows, schema, "html", to_valid_utf8("text")
            )
        )
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.8,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=20,
        weightCol="weight",
        seed=0,
    )
    with cached(nodes_df) as cached_df:
        if cached_df.isEmpty():
            raise ValueError("There is no labelled page to learn from")
        return classifier.fit(
            cached_df.withColumn("features", array_to_vector("values"))
        )


@functools.cache
def starter_extractor(spark: SparkSession) -> Extractor:
    """Return a site-agnostic extractor, trained on synthetic pages once per session."""
    return Extractor.of(
        spark, train_trees(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))
    )


def extract_main_text(pages_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Add or replace ``text`` with the main content of ``html``, excluding boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Every row is preserved and parsed in full, regardless of
    length or nesting depth. Null pages, empty pages and pages without main text produce an empty
    string. The output is deterministic, and an empty input returns an empty DataFrame.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        forest = Forest([Page(html) for html in markup.to_pylist()])
        scorable = forest.voters()
        log_odds = np.zeros(len(forest.nodes))
        log_odds[scorable] = extractor.score(
            compute_node_features(forest).take(scorable, axis=1)
        )
        selected = decode(forest, log_odds)
        blocks = [
            node.text if keep else "" for node, keep in zip(forest.nodes, selected)
        ]
        texts = (
            filter(None, blocks[start:end]) for start, end in pairwise(forest.bounds)
        )
        return pa.array(map(BLOCK_SEPARATOR.join, texts), pa.string())

    return unpack_rows(
        pack_rows(
            pages_df, apply_text_kernel(extract_batch, "string", "html").alias("main")
        ),
        text="main",
    )


def decode(forest: Forest, log_odds: np.ndarray) -> list[bool]:
    """Return the node mask that maximises total log odds under the parent-child constraints.

    A bottom-up pass computes each node's gain: its own score plus its children's positive gains,
    or its best child's gain if none is positive. A top-down pass then selects those children
    wherever the parent is selected.
    """
    gains = log_odds.tolist()
    parents = forest.parent.tolist()
    best_gains = [0.0 if node.text else -np.inf for node in forest.nodes]
    best_children = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        gains[node] += min(best_gains[node], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= best_gains[parent]:
                best_gains[parent], best_children[parent] = gains[node], node
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_children[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def _build_training_rows(markup: pa.Array, texts: pa.Array) -> pa.Array:
    """Build training rows from each page's nodes, down-weighting nodes of large pages."""
    forest = Forest([Page(html) for html in markup.to_pylist()])
    targets = [set(text.split(BLOCK_SEPARATOR)) - {""} for text in texts.to_pylist()]
    is_main = np.array(
        [node.text in targets[page] for node, page in zip(forest.nodes, forest.page)]
    )
    scorable = forest.voters()
    features = compute_node_features(forest)[:, scorable]
    rows = to_struct_array(
        values=to_list_array(
            np.arange(len(scorable) + 1) * len(features), features.T.ravel()
        ),
        label=(forest.below(is_main)[scorable] > 0).astype(float),
        weight=np.diff(forest.bounds)[forest.page[scorable]] ** -0.5,
    )
    return to_list_array(np.searchsorted(scorable, forest.bounds), rows)
