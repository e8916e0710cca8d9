"""Spark session helpers for configuration, shared storage, checkpointing, partitioning and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# A task can sort or aggregate this many values (rows times columns) in a few hundred megabytes of memory.
SHUFFLED_VALUES_PER_TASK = 8_000_000
# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_session() -> SparkSession:
    """Get or create the Spark session. Cluster settings come from ``spark-submit``."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return SparkSession.builder.appName("convlift").config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override the given SQL settings. Jobs in the original session are not affected."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Calling getOrCreate() on a running session leaves cluster settings in its conf that cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="convlift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Joins inside the block get accurate size statistics."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small table with too few files to one partition per core. Large tables are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) >= num_cores * MIN_SPLIT_BYTES
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores, *(["row_id"] if "row_id" in df.columns else []))


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads several file splits, without a shuffle.

    Every task produces one sketch per group, and a single task merges a group's sketches. Coalescing
    bounds the number of sketches by cluster size rather than table size.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )


def estimate_num_partitions(rows: DataFrame, row_count: float) -> int | None:
    """Estimate the partitions needed to shuffle ``row_count`` rows of this width, or None if one per core is enough."""
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count * len(rows.columns) / SHUFFLED_VALUES_PER_TASK)
    return (
        max(num_partitions, get_shuffle_partitions(spark))
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` using a count from `estimate_num_partitions`. None leaves partitioning to Spark."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def sort_within_partitions(rows: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort each partition. The explode stops the optimizer from removing the sort when a broadcast join follows."""
    return (
        rows.sortWithinPartitions(*sort_keys)
        .withColumn("_once", explode(lit([0])))
        .drop("_once")
    )


def add_codegen_barrier(wide_df: DataFrame) -> DataFrame:
    """Break whole-stage codegen after a wide projection. No partitions are merged, but their order may change.

    Spark would otherwise fuse the projection with downstream array construction. The generated method
    is then too large for the JVM to JIT-compile and runs two to four times slower.
    """
    return wide_df.coalesce(2**31 - 1)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes and plan statistics. Does not trigger a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(frame: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold_bytes


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (names, offsets or metrics) via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
