"""Resolve root nodes in a forest of parent-child edges."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from guichet.operators.joins import Lookup
from guichet.storage import Workspace

# A broadcast table can be joined several times per iteration without a shuffle.
_BROADCAST_HOPS = 7


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given a forest's (``node``, ``parent``) edges.

    Uses pointer jumping: each iteration extends every unresolved path with the path of its current
    ancestor, at least doubling its length. A chain of a million edges takes at most twenty
    iterations, and no tree is ever collected into one task. Each iteration's intermediate table is
    deleted as soon as the next one is written.
    """
    paths = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("arrived"),
    )
    previous_workspace = None
    while True:
        workspace = Workspace(edges.sparkSession)
        observation = Observation()
        nb_unresolved = F.count_if(~paths.arrived).alias("unfinished")
        has_cycle = (F.max("depth") > F.count("*")).alias("cyclic")
        ancestor_path = F.struct("root", "depth", "arrived").alias("onward")
        observed = paths.observe(observation, nb_unresolved, has_cycle)
        path_lookup = Lookup(
            observed.select(observed.node.alias("root"), ancestor_path),
            ["root"],
            workspace,
        )
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
        paths = path_lookup.table.select(F.col("root").alias("node"), "onward.*")
        if observation.get["cyclic"]:
            raise ValueError("The parent links contain a cycle")
        if not observation.get["unfinished"]:
            return paths.drop("arrived")
        unresolved_paths = paths.filter("NOT arrived")
        for _ in range(_BROADCAST_HOPS if path_lookup.is_broadcast else 1):
            unresolved_paths = _extend_paths(unresolved_paths, path_lookup)
        paths = paths.filter("arrived").unionByName(unresolved_paths)


def _extend_paths(paths: DataFrame, path_lookup: Lookup) -> DataFrame:
    """Extend each path with its ancestor's. A path is resolved once it reaches a parentless node."""
    return path_lookup.attach_to(paths).select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
        F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
    )
