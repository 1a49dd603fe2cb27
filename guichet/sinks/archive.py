"""The long-term archive: enriched tickets in Parquet, partitioned by creation date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guichet.errors import SettingsError
from guichet.functions.times import parse_iso_timestamp, utc_date
from guichet.schemas import ENRICHED_FIELDS, ENRICHED_SCHEMA
from guichet.storage import Location

DAY_COLUMN = "jour"


def rebalance_by_day(tickets: DataFrame) -> DataFrame:
    """Add the day column and rebalance on it to limit the number of files per partition.

    Unlike a repartition, a rebalance splits a skewed day across several tasks.
    """
    dated_tickets = tickets.select(
        *ENRICHED_FIELDS, utc_date("created_at_ts").alias(DAY_COLUMN)
    )
    return dated_tickets.hint("rebalance", DAY_COLUMN)


def created_at_day() -> Column:
    """Return the UTC date of ``created_at`` as a string, empty if null or unparseable."""
    return _format_day(utc_date(parse_iso_timestamp(F.col("created_at"))))


@dataclass(frozen=True)
class DailyArchive:
    """A ticket archive partitioned by day.

    It is written by either batch appends or a stream, never both, because a streaming sink's
    metadata log lists only its own files.

    Tickets are partitioned by their stored timestamp, which may be missing or stale. A small index
    lists the partitions holding tickets with a different `created_at_day`, so a lookup by ticket
    key scans few extra partitions.
    """

    spark: SparkSession
    path: str

    def append(self, tickets: DataFrame) -> None:
        """Append tickets to their day partitions without modifying existing files."""
        self.require_appendable()
        # Write the index first: if the ticket write then fails, it merely lists extra partitions.
        _find_partition_mismatches(tickets).write.mode("append").parquet(self._index())
        rebalance_by_day(tickets).write.partitionBy(DAY_COLUMN).mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the archive; later appends are not visible in the result."""
        Location(self.spark, self.path).make_folder()
        schema = StructType(list(ENRICHED_SCHEMA)).add(DAY_COLUMN, "date")
        return self.spark.read.schema(schema).parquet(self.path)

    def on_the_days_of(self, tickets: DataFrame) -> DataFrame:
        """Return the archived rows with the same `created_at_day` as any of the given tickets."""
        self.require_appendable()
        days = tickets.select(created_at_day().alias("written")).distinct()
        index = self.spark.read.schema("written string, filed string").parquet(
            self._index()
        )
        # Safe to collect: both lists are bounded by the number of distinct dates.
        day_sets = days.join(index, "written", "left").agg(
            *map(F.collect_set, index.columns)
        )
        created_days, partition_days = day_sets.first()
        candidates = self.read().filter(
            _format_day(F.col(DAY_COLUMN)).isin(created_days + partition_days)
        )
        return candidates.filter(created_at_day().isin(created_days))

    def require_appendable(self) -> None:
        if self._is_fed():
            raise SettingsError(
                f"A stream feeds {self.path}, and would hide rows added to it"
            )

    def require_feedable(self) -> None:
        if not self._is_fed() and Location(self.spark, self.path).glob(
            f"{DAY_COLUMN}=*"
        ):
            raise SettingsError(
                f"{self.path} already holds rows, which a stream would hide"
            )

    def _is_fed(self) -> bool:
        return (Location(self.spark, self.path) / "_spark_metadata").exists()

    def _index(self) -> str:
        """Return the index path, building the index first if it is missing."""
        index = Location(self.spark, self.path) / "_index/misfiled"
        if not (index / "_built.json").exists():
            _find_partition_mismatches(self.read()).write.mode("append").parquet(
                index.path
            )
            (index / "_built.json").create_json(True)
        return index.path


def _find_partition_mismatches(tickets: DataFrame) -> DataFrame:
    day_columns = created_at_day().alias("written"), _format_day(
        utc_date("created_at_ts")
    ).alias("filed")
    return tickets.select(*day_columns).distinct().filter("written != filed")


def _format_day(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(""))
