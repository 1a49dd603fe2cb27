"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies and orders documents: the id (nulls last), then a hash of the text.
# Rows that match on both are the same document; rows that share only an id are distinct.
KEY = ["document", "version"]

_MAX_DOC_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Return the `KEY` columns, derived from ``doc_id`` and ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("document"),
        F.xxhash64("text").alias("version"),
    ]


def get_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the `KEY` columns and ``text``, deduplicated by `KEY`."""
    return documents.select(*document_key(), "text").dropDuplicates(KEY)


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside the operator's working columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(packed_df: DataFrame, **new_columns: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and add `new_columns`, replacing columns of the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, F.col(value) if isinstance(value, str) else value)
    return packed_df.select(row.alias("row")).select("row.*")


def sort_merge_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str] | str,
    how: str = "inner",
) -> DataFrame:
    """Force a sort-merge join, for inputs that both grow with the corpus and must not be broadcast.

    Use `skew.HotKeys` if the join key may be skewed in `left_df`.
    """
    return left_df.join(right_df.hint("merge"), keys, how)
