"""Near-duplicate clustering: MinHash LSH finds candidates, and full shingle sets verify them.

1. Documents with identical shingle sets collapse into one node, so a group of exact duplicates
   costs the same as a single document.
2. Each LSH bucket uses its most central node as a pivot, and members are compared only with the
   pivot. This connects a cluster of any size with a few comparisons per member.
3. Members of a pivot that remain in different components may still match each other. A count
   filter prunes those that share too few shingles with the other components. The rest are compared
   in pairs of blocks, and only edges that merge components are returned.

Bucket sizes are not capped, so every pair that shares a band is either connected or proven
dissimilar. All joins on large buckets and clusters are salted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.llm.components import connected_components, merge_labels, relabel
from guichet.llm.rows import (
    KEY,
    document_key,
    sort_merge_join,
    pack_rows,
    get_distinct_texts,
    unpack_rows,
)
from guichet.llm.sketches import SimilarityConfig
from guichet.llm.skew import HotKeys
from guichet.operators.ordered import OrderedBlocks, RunningSum
from guichet.storage import Workspace, materialize, scratch_scope

# These only control how step 3 is partitioned: the maximum sets per block, the approximate
# shingles per block, and the number of columns a task multiplies per batch.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2**18
_COLUMN_BATCH_SIZE = 4096

_MIXED = -1


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``n_shingles``, ``component_id`` and ``kept``, preserving all rows.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    document. Texts are never truncated; null or blank texts match nothing.

    Rows with the same ID and text count as one document and get the same result. Different texts
    with the same ID are ordered by hash. Null IDs sort last, so ``component_id`` is null only if
    every ID in the component is null. Empty input produces empty output.
    """
    joined = sort_merge_join(
        pack_rows(documents, *document_key()),
        _cluster_documents(documents, similarity),
        KEY,
    )
    return unpack_rows(
        joined, n_shingles="size", component_id="component_id", kept="kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row for each document that `group_near_duplicates` flags as kept."""
    deduplicated = pack_rows(documents, *document_key()).dropDuplicates(KEY)
    representatives = _cluster_documents(documents, similarity).filter("kept")
    return unpack_rows(sort_merge_join(deduplicated, representatives, KEY, "left_semi"))


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with `KEY`, ``size``, ``component_id`` and ``kept``."""
    output_workspace = Workspace(documents.sparkSession)
    with scratch_scope():
        identity = F.struct(*document_key(), "doc_id").alias("identity")
        summaries = materialize(
            documents.select(
                identity, similarity.summary("text").alias("summary")
            ).select("identity", "summary.*")
        )
        nodes = materialize(
            summaries.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("identity").alias("first"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _find_components(nodes, get_distinct_texts(documents), similarity)
        labelled = nodes.select("digest", "first", F.col("node").alias("component"))
        labelled = materialize(relabel(labelled, "component", labels))
        representatives = materialize(
            labelled.groupBy("component").agg(F.min("first").alias("leader"))
        )
        digest_representatives = (
            HotKeys(labelled, "component")
            .join(labelled, representatives)
            .select("digest", "leader")
        )
        representative = F.coalesce("leader", "identity")
        return output_workspace.materialize(
            HotKeys(summaries, "digest")
            .join(summaries.drop("buckets"), digest_representatives, "left")
            .select(
                *(f"identity.{name}" for name in KEY),
                "size",
                representative["doc_id"].alias("component_id"),
                (representative == F.col("identity")).alias("kept"),
            )
            .dropDuplicates(KEY)
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pivot_pairs = _assign_pivots(nodes)
    paired_nodes = pivot_pairs.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    node_keys = sort_merge_join(
        nodes.select("node", "first.*"), paired_nodes, "node", "left_semi"
    )
    shingles = similarity.shingles("text").alias("shingles")
    sets = materialize(sort_merge_join(texts, node_keys, KEY).select("node", shingles))

    hot_pivots = HotKeys(pivot_pairs, "pivot")
    set_pairs = hot_pivots.join(
        sort_merge_join(pivot_pairs, sets, "node"), sets.toDF("pivot", "others")
    )
    set_cols = (F.array_intersect("shingles", "others"), "shingles", "others")
    is_match = similarity.links(*(F.size(column).cast("long") for column in set_cols))
    labels = connected_components(set_pairs.filter(is_match).select("pivot", "node"))

    pivot_members = relabel(
        pivot_pairs.withColumn("component", F.col("node")), "component", labels
    )
    candidates = _find_merge_candidates(pivot_members, hot_pivots, sets, similarity)
    return merge_labels(
        labels, connected_components(_links_between(candidates, sets, similarity))
    )


def _assign_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every bucket it shares with other nodes.

    A node's centrality is the total size of its shared buckets. This favours the original text,
    which its variants resemble more closely than they resemble each other.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    hot_buckets = HotKeys(members, "bucket")
    scored_nodes = materialize(
        hot_buckets.join(members, bucket_sizes)
        .groupBy("node")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    members = scored_nodes.select(
        "centrality", "node", F.explode("buckets").alias("bucket")
    )
    most_central = F.max(F.struct("centrality", "node"))["node"]
    pivots = materialize(members.groupBy("bucket").agg(most_central.alias("pivot")))
    pivot_pairs = hot_buckets.join(members, pivots).filter("node != pivot")
    return materialize(pivot_pairs.select("pivot", "node").distinct())


def _find_merge_candidates(
    pivot_members: DataFrame,
    hot_pivots: HotKeys,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find the members of each pivot that share enough shingles with its other components.

    The similarity upper bound assumes that all shared shingles belong to a single set, which may
    be as small as the pivot's smallest member.
    """

    def filter_multi_component(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        is_multi_component = (F.min("component") != F.max("component")).alias("divided")
        groups = materialize(
            df.groupBy(*hot_keys.keys)
            .agg(is_multi_component)
            .filter("divided")
            .drop("divided")
        )
        return hot_keys.join(df, groups, "left_semi")

    member_cols = ["pivot", "component", "node"]
    unresolved = materialize(
        sort_merge_join(filter_multi_component(pivot_members, hot_pivots), sets, "node")
    )
    with_size = unresolved.withColumn("size", F.size("shingles").cast("long"))
    exploded = with_size.select(
        *member_cols, "size", F.explode("shingles").alias("shingle")
    )
    hot_shingles = HotKeys(exploded, "shingle", "pivot")
    shared_counts = (
        filter_multi_component(exploded, hot_shingles)
        .groupBy(*member_cols, "size")
        .count()
    )
    min_sizes = materialize(
        with_size.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    could_match = similarity.links(
        F.col("count"), F.col("size"), F.greatest("count", "smallest")
    )
    return materialize(
        hot_pivots.join(shared_counts, min_sizes)
        .filter(could_match)
        .select(*member_cols, "size")
    )


def _links_between(
    rivals: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the merge candidates in `rivals` and return the pairs of components to merge.

    A set is never shuffled to a block that contains only its own component.
    """
    cumulative_load = RunningSum(
        F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    )
    with_load = OrderedBlocks(rivals, ["pivot"], ["component", "node"]).scan(
        rivals, load=cumulative_load
    )
    with_block = materialize(
        with_load.withColumn("block", F.expr(f"(load - 1) div {BLOCK_SHINGLES}"))
    )

    block_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).otherwise(_MIXED)
    blocks = materialize(
        with_block.groupBy("pivot", "block").agg(block_component.alias("kind"))
    )
    other_blocks = blocks.toDF("pivot", "other_block", "other_kind")
    blocks_to_compare = sort_merge_join(
        blocks, other_blocks.drop("other_block").distinct(), "pivot"
    ).filter((F.col("kind") != F.col("other_kind")) | (F.col("kind") == _MIXED))
    block_pairs = sort_merge_join(
        blocks_to_compare, other_blocks, ["pivot", "other_kind"]
    )
    tile = F.array_sort(F.array("block", "other_block")).alias("tile")
    return (
        sort_merge_join(
            sort_merge_join(with_block, sets, "node"), block_pairs, ["pivot", "block"]
        )
        .filter("component != other_kind")
        .select("pivot", tile, "component", "shingles")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda table: _link_components(table, similarity), "one long, other long"
        )
    )


def _link_components(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that connect the tile's matching components, at most one edge per set."""
    components = tile["component"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    adjacency = similarity.links(
        _compute_intersection_sizes(sets.flatten().to_numpy(), sizes),
        sizes,
        sizes[:, None],
    )
    adjacency |= components == components[:, None]
    labels, previous_labels = components, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels.max()).min(axis=1),
            labels,
        )
    changed = labels != components
    return pa.table({"one": components[changed], "other": labels[changed]})


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets as a binary matrix product."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(frequencies > 1)[shingle_ids[is_shared]], _COLUMN_BATCH_SIZE
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        matrix = np.zeros((len(sizes), _COLUMN_BATCH_SIZE), np.float32)
        matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
