"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from convlift.runtime import is_local_mode, session_settings, get_shuffle_partitions
from convlift.sources.store import Store
from convlift.sources.tables import SCHEMAS, table_path

# Limits micro-batch size, and therefore the work per task, when a stream catches up on a backlog.
FILES_PER_BATCH = 1000

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late data is always accepted, so no watermark evicts state. RocksDB keeps the state on disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table's Parquet directory as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, table))


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows, resuming from the last checkpoint.

    By default, this returns once all available data is processed. If ``every`` is a trigger interval such as
    '1 minute', it polls for new files until the query is stopped.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    with session_settings(spark, _stream_settings(spark)):
        query = writer.start(checkpointLocation=store.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings a query inherits at startup, preserving any state store provider set on the session."""
    settings = (
        {}
        if spark.conf.get(_STATE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if is_local_mode(spark):
        # Streams never coalesce small shuffle partitions, and each partition commits a state store in every batch.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
