"""Mixing sources to target weights, with built-in functions only.

A source that must give more than it holds is taken in complete epochs first. What is left of its
target is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each
document draws an exponential key divided by its quality, and the source is taken in the order of
these keys until the running sum of sizes reaches the rest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.llm.corpus import word_count
from guichet.llm.rows import sort_merge_join, pack_rows, unpack_rows
from guichet.operators.joins import Lookup
from guichet.operators.ordered import OrderedBlocks, RowNumber, RunningSum
from guichet.storage import Workspace, materialize, scratch_scope

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3

_FIXED_POINT_SCALE = 2**52
_MAX_SAMPLING_KEY = 2**63 - 1
# Decimals add up to the same sum in any order, so that reruns find the same targets.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 18)"


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take the weights in turn."""
    in_order = documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    # The serial numbers rise with the order but have gaps, and are stable once written down.
    sources = materialize(
        in_order.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked = OrderedBlocks(sources, [], ["serial"]).scan(sources, rank=RowNumber())
    weight = F.lit([float(each) for each in cycle])[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def prose_ratio(text: Column | str) -> Column:
    """A simple quality: the share of a text that is not in runs of two or more ASCII symbols."""
    without_runs = F.regexp_replace(text, r"\p{Punct}{2,}", "")
    return F.try_divide(F.octet_length(without_runs), F.octet_length(text))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``copies``, how often the mix takes a row, ``source_size`` and ``target``.

    The sources share `budget` (default: the size of the corpus) by `weights`, a table of
    ``source`` and ``weight``. A target stops at `max_epochs` times its source's size, and the
    excess is shared among the others. `size` defaults to the words of ``text`` and `quality` to
    its `prose_share`. A source misses its target by at most half a document.

    Every row stays. Null is a source of its own. Weights count to 18 decimal places, and a source
    without a positive, finite one has target 0. A null size counts as 0. A quality that is null,
    zero or not finite is drawn last. The draw depends only on `seed` and the `identity` columns, so
    reruns agree and repeated rows are taken or left together, like one larger document. A text of
    any length counts whole, a null or empty one has size 0, and an empty table stays empty.
    """
    if budget is not None and not budget >= 0:
        raise ValueError(f"Impossible budget: {budget}")
    size = word_count("text") if size is None else F.zeroifnull(size)
    quality = prose_ratio("text") if quality is None else quality
    drawn = [
        F.struct("source").alias("pool"),
        _sampling_key(identity, quality, seed).alias("key"),
    ]
    result = Workspace(documents.sparkSession)
    with scratch_scope():
        lots = materialize(documents.groupBy(*drawn).agg(F.sum(size).alias("size")))
        targets = _compute_source_targets(lots, weights, budget, max_epochs)
        plans = sort_merge_join(
            targets, _find_cutoff_keys(lots, targets), "pool", "left"
        )
        plans = Lookup(plans, ["pool"], result)
    is_drawn = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return unpack_rows(
        plans.attach_to(pack_rows(documents, *drawn)),
        source_size="source_size",
        target="target",
        copies=(F.col("epochs") + is_drawn).cast("int"),
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each row, unchanged, as often as `plan_mix` with these options takes it."""
    marked = documents.withColumn("_original", F.struct("*"))
    planned = plan_mix(marked, weights, **options)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return planned.select("_original", copies).select("_original.*")


def _sampling_key(identity: Sequence[str], quality: Column, seed: int) -> Column:
    """The logarithm of an exponential variate over the quality, in fixed point."""
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(_FIXED_POINT_SCALE)) + 0.5
    ) / _FIXED_POINT_SCALE
    key = (F.log(-F.log(uniform)) - F.log(quality)) * _FIXED_POINT_SCALE
    return F.coalesce(key.try_cast("long"), F.lit(_MAX_SAMPLING_KEY))


def _compute_source_targets(
    lots: DataFrame, weights: DataFrame, budget: float | None, epochs: int
) -> DataFrame:
    """Each source's target, as whole ``epochs`` and a ``rest``."""
    weight = F.col("weight").try_cast(_WEIGHT_DECIMAL_TYPE)
    positive = weights.filter(weight > 0).groupBy(F.struct("source").alias("pool"))
    sizes = lots.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = sort_merge_join(
        sizes, positive.agg(F.max(weight).alias("weight")), "pool", "left"
    )
    sources = materialize(sources.withColumn("cap", F.col("source_size") * epochs))
    due = F.zeroifnull(F.col("weight") * _compute_budget_per_weight(sources, budget))
    return (
        sources.select(
            "pool", "source_size", F.least("cap", due).cast("double").alias("target")
        )
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )


def _compute_budget_per_weight(sources: DataFrame, budget: float | None) -> float:
    """What a unit of ``weight`` gets, once the sources above their ``cap`` have given up the rest.

    Each pass caps all the sources that the last share overfills, and shares out what they leave.
    """
    total = F.sum("source_size") if budget is None else F.lit(budget)
    share = 0.0
    while True:
        is_capped = F.col("cap") < F.col("weight") * share
        left = total - F.zeroifnull(F.sum(F.when(is_capped, F.col("cap"))))
        open_weight = F.sum(F.when(~is_capped, F.col("weight"))).cast("double")
        raised = sources.agg(left / open_weight).first()[0]
        if raised is None or raised <= share:
            return share
        share = raised


def _find_cutoff_keys(lots: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's largest key that brings it nearer to its target. Hot sources sum in blocks."""
    summed = OrderedBlocks(lots, ["pool"], ["key"]).scan(
        lots, reached=RunningSum("size")
    )
    rests = Lookup(targets.select("pool", "rest"), ["pool"])
    taken = rests.attach_to(summed).filter(
        F.col("reached") - F.col("size") / 2 < F.col("rest")
    )
    return taken.groupBy("pool").agg(F.max("key").alias("last_key"))
