"""Sharding by jump consistent hashing (Lamping and Veach, 2014), with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from guichet.llm.rows import pack_rows, unpack_rows
from guichet.operators.ordered import OrderedBlocks, RowNumber
from guichet.storage import materialize

DEFAULT_NUM_SHARDS = 40

# A key jumps about ln(shards) times. Even among 2^31 shards, more jumps than this have a
# probability below 1e-50.
_MAX_JUMPS = 128
_UNIFORM_SCALE = 2**53


def jump_consistent_hash(key: Column | str, shards: int) -> Column:
    """A shard from 0 to ``shards - 1``, evenly, from the key's text form alone; null is a key too.

    As shards are appended, a key jumps to shard n with probability ``1 / (n + 1)`` and otherwise
    stays. Each step goes straight to its next jump, with a draw hashed from the key and its shard.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")

    def jump(state: Column, _step: Column) -> Column:
        draw = (
            F.pmod(F.xxhash64(state["seed"], state["shard"]), F.lit(_UNIFORM_SCALE)) + 1
        ) / _UNIFORM_SCALE
        landing = (state["shard"] + 1) / draw
        landed = state.withField("shard", landing.cast("int"))
        return F.when(landing < shards, landed).otherwise(state)

    key = F.col(key) if isinstance(key, str) else key
    start = F.struct(
        F.xxhash64(key.cast("string")).alias("seed"), F.lit(0).alias("shard")
    )
    steps = F.array_repeat(F.lit(0), min(shards - 1, _MAX_JUMPS))
    return F.aggregate(steps, start.cast("struct<seed: long, shard: int>"), jump)[
        "shard"
    ]


def assign_shards(
    documents: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    key: Column | str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard``, the `jump_shard` of `key`, and ``slot``, the place in it from 0.

    Slots have no gaps, and shuffle a shard by a hash of `seed` and the row's numbers and texts.
    Every row stays, whatever is null in it. Rows with equal keys share a shard, so ``key="text"``
    keeps copies together; repeated rows get consecutive slots. Texts of any length pass through
    unchanged, and an empty table stays empty.

    A shard is numbered in blocks, so neither it nor a hot key has to fit in one task.
    """
    plain = (NumericType, StringType, BinaryType)
    content = [
        F.col("row")[f.name] for f in documents.schema if isinstance(f.dataType, plain)
    ]
    # The serial numbers tell repeated rows apart, and are stable only once they are written down.
    rows = materialize(
        pack_rows(
            documents, jump_consistent_hash(key, shards).alias("shard")
        ).withColumns(
            {
                "draw": F.xxhash64(F.lit(seed), *content),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    numbered = OrderedBlocks(rows, ["shard"], ["draw", "serial"]).scan(
        rows, number=RowNumber()
    )
    return unpack_rows(numbered, shard="shard", slot=F.col("number") - 1)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new folder with a ``shard=N`` folder for each shard, its files in slot order."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)
