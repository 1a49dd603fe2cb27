"""A folder of recorded tables used as input to the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guichet.schemas import COMMIT_SCHEMA, ENRICHED_SCHEMA, STORE_SCHEMA, TICKET_SCHEMA
from guichet.sources.files import PARQUET
from guichet.sources.logs import FolderLog


@dataclass(frozen=True)
class Dataset:
    """A set of tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def ticket_log(self) -> FolderLog:
        """Return the recorded log of the ticket topic."""
        return FolderLog(self.spark, self.path("ticket_log"))

    def messages(self) -> DataFrame:
        """Read all messages from the ticket topic."""
        return self.ticket_log().snapshot()

    def text_messages(self) -> DataFrame:
        """Read all messages from the plain-text topic."""
        return FolderLog(self.spark, self.path("text_log")).snapshot()

    def all_messages(self) -> DataFrame:
        """Read all messages from both topics."""
        return self.messages().unionByName(self.text_messages())

    def archive(self) -> DataFrame:
        """Read the enriched tickets exported by earlier runs."""
        return self._read("ticket_archive", ENRICHED_SCHEMA)

    def outbox(self) -> DataFrame:
        """Read the new tickets waiting to be published."""
        return self._read("ticket_outbox", TICKET_SCHEMA)

    def store(self) -> DataFrame:
        """Read the database dump of raw tickets."""
        return self._read("ticket_store", STORE_SCHEMA)

    def commits(self) -> DataFrame:
        """Read all consumer group offset commits."""
        return self._read("group_commits", COMMIT_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return PARQUET.read(self.spark, self.path(table), schema)
