"""Ordered text exports: sample files with their key tables, and score files.

An export is a directory of part files written in parallel. Reading them in filename order preserves row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, url_decode, url_encode

from convlift.functions.scores import nan_to_null
from convlift.operators.dedup import first_non_null
from convlift.runtime import run_concurrently
from convlift.sources.store import Store
from convlift.sources.text_files import BLOCK, in_file_order, scan_lines, with_blocks


def write_samples(
    store: Store, name: str, samples: DataFrame, partition_col: str | None = None
) -> None:
    """Write samples already sorted by ``line_no`` to ``<name>/lines``, and their keys to ``<name>/keys``.

    If ``partition_col`` is given, the lines are partitioned into one directory per value.
    """
    lines, partition_by = samples, []
    if partition_col is not None:
        lines = samples.withColumn(
            partition_col, url_encode(partition_col)
        ).sortWithinPartitions(partition_col, "line_no")
        partition_by = [partition_col]
    write_lines = partial(store.write_lines, f"{name}/lines", lines, partition_by)
    run_concurrently(
        store.spark,
        [write_lines, partial(store.write_table, f"{name}/keys", samples.drop("line"))],
    )


def has_samples(store: Store, name: str) -> bool:
    """Return whether both the lines and the keys of a sample export are committed."""
    return store.is_finished(f"{name}/lines") and store.is_finished(f"{name}/keys")


def read_samples(store: Store, name: str) -> DataFrame:
    """Read the key table of a sample export and join each row to its ``line``."""
    lines = in_file_order(
        scan_lines(store.spark, store.path(f"{name}/lines")).drop("file_name")
    )
    return store.read_table(f"{name}/keys").join(lines, "line_no")


def deduplicate_scores(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each instance's first non-null, non-NaN score in ``row_id`` order, or null if it has none."""
    cleaned_scores = scores.withColumn("prob", nan_to_null(col("prob")))
    return cleaned_scores.groupBy(*group_cols, "instanceID").agg(
        first_non_null("prob").alias("prob")
    )


def write_scores(store: Store, name: str, scores: DataFrame) -> None:
    """Export ``instanceID`` and ``prob`` as CSV, in ascending ``instanceID`` order."""
    store.write_csv(name, scores.select("instanceID", "prob").orderBy("instanceID"))


def write_partitioned_scores(
    store: Store, name: str, scores: DataFrame, partition_col: str
) -> None:
    """Export scores like `write_scores`, partitioned by a non-null string column, in a single job."""
    sorted_scores = scores.select(
        url_encode(partition_col).alias(partition_col), "instanceID", "prob"
    ).orderBy(partition_col, "instanceID")
    store.write_csv(name, sorted_scores, [partition_col])


def read_partitioned_scores(store: Store, name: str, partition_col: str) -> DataFrame:
    """Read the output of `write_partitioned_scores`, adding a zero-based ``line_no`` per partition value."""
    scores = store.spark.read.csv(
        store.path(name),
        f"instanceID bigint, prob double, {partition_col} string",
        header=True,
    )
    # Spark reads an empty partition value back as null.
    partition_value = coalesce(url_decode(partition_col), lit("")).alias(partition_col)
    return in_file_order(
        with_blocks(scores).select(partition_value, "instanceID", "prob", *BLOCK),
        by=[partition_col],
    )
