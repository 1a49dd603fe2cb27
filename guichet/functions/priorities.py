"""Ticket priority levels. Matching is exact and case-sensitive: ``Haute`` is not a priority."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from lowest to highest priority.
PRIORITIES = ("basse", "moyenne", "haute", "critique")
URGENT_PRIORITIES = ("haute", "critique")


def has_known_priority() -> Column:
    return F.coalesce(F.col("priorite").isin(*PRIORITIES), F.lit(False))


def is_urgent() -> Column:
    return F.coalesce(F.col("priorite").isin(*URGENT_PRIORITIES), F.lit(False))


def priority_level() -> Column:
    """Return the numeric level, starting at 1 for the lowest priority; 0 if null or unknown."""
    level = F.array_position(F.lit(list(PRIORITIES)), F.col("priorite"))
    return F.coalesce(level.cast("int"), F.lit(0))


def priority_name(level: Column) -> Column:
    """Map a `priority_level` back to its name. Level 0 returns null."""
    return F.get(F.lit(list(PRIORITIES)), level - 1)
