"""Corpus tables and the column expressions shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Corpus:
    """A directory in which each table is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items that must not be trained on: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
