"""Start streaming queries with the configuration shared by all jobs in this package."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State never expires in these jobs, so use RocksDB to keep it on executor disk instead of the heap.
# Checkpoint only each batch's changes, and disable row counting to avoid a lookup on every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, or, if unset, process available data and stop.

    Restarting with the same `checkpoint` directory resumes from where the query stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # Adaptive query execution cannot coalesce state partitions, so unless explicitly configured,
    # use one shuffle partition per core instead of Spark's default of 200.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _start_lock, _apply_default_settings(
        spark, _STATE_SETTINGS | shuffle_settings
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
