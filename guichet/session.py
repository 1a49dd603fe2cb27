"""Spark session settings. Results do not depend on them, so you can also use your own session."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Spark's default Parquet timestamp encoding has no statistics, so filters could not skip files.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# For streaming state that grows with the data: keep it on the executors' disks and upload only
# each batch's changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For queries whose result is written to storage: delete shuffle files when the query ends
# instead of waiting for JVM garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum size of a broadcast lookup table, in bytes of row data.
BROADCAST_SETTING = "spark.guichet.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

_DEFAULTS = {**TIMESTAMP_PUSHDOWN_CONF, "spark.sql.session.timeZone": "UTC"}


def get_session(app_name: str = "guichet") -> SparkSession:
    """Get or create a Spark session. Settings from ``spark-submit`` override the defaults."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    defaults = dict(_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_streaming_query_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's streaming query id, which is stable per checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextlib.contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
