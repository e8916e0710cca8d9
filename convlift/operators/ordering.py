"""Row numbers, running totals and order statistics, without moving a table into a single partition.

Rows are split into ordered runs, one per task. Each task computes local results for its run, then adds
the totals of all preceding runs from an offset table with one row per run.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from convlift.operators.joins import lookup
from convlift.runtime import checkpointed, run_concurrently
from convlift.sources.store import stored

# Number of bits of the target values resolved by each pass of `values_at_ranks`.
BITS_PER_PASS = 10


def with_position(
    rows: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Sort the rows and add consecutive zero-based row numbers. Output partitions follow the sort order.

    Rows that tie on ``order`` land in the same partition, so end it with a tiebreaker column. Numbering
    restarts in each ``by`` group. ``by`` is intended for a few non-null groups of any size, such as output files.
    """
    indexed, offsets = _compute_run_offsets(
        rows.orderBy(*by, *order).withColumn("_run", spark_partition_id()), by, ["_run"]
    )
    # Safe to broadcast: there is one run per shuffle partition, regardless of the row count.
    numbered = indexed.join(broadcast(checkpointed(offsets)), [*by, "_run"])
    return numbered.select(*rows.columns, expr("_place + _shift").alias(name))


def with_row_numbers(
    rows: DataFrame,
    run_keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows in their physical order, starting from 0 in each ``by`` group.

    The ``by`` and ``run_keys`` columns together identify a contiguous run of rows read by a single task,
    such as a file block. Runs are sorted by ``order``. The number of runs grows with the data, so their
    offsets are broadcast only when small enough.
    """
    indexed, offsets = _compute_run_offsets(rows, by, run_keys, order, keep=stored)
    numbered = lookup(indexed, stored(offsets), [*by, *run_keys], deal_by=["_place"])
    return numbered.select(*rows.columns, expr("_place + _shift").alias(name))


def sort_with_position(
    rows: DataFrame, order: Sequence[Column], name: str = "sort_position"
) -> DataFrame:
    """Apply `with_position` to a stored table with no unique key. Duplicate rows may span several partitions."""
    with_tiebreaker = rows.withColumn("_copy", monotonically_increasing_id())
    return with_position(with_tiebreaker, [*order, "_copy"], name).drop("_copy")


def align_by_position(
    left: DataFrame, right: DataFrame, order: str = "row_id"
) -> DataFrame:
    """Sort each DataFrame by ``order`` and left join on row position. Extra rows in ``right`` are dropped."""
    left, right = run_concurrently(
        left.sparkSession,
        [partial(with_position, rows, [order]) for rows in (left, right)],
    )
    return left.join(right.drop(order), "row_position", "left")


def with_running_totals(
    rows: DataFrame, order: str, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add inclusive running sums of integer columns, ordered by the unique ``order`` column.

    ``totals`` maps each output column to the column it sums. Sums restart in each ``by`` group. ``by`` is
    intended for a few non-null groups of any size, such as the columns of a table.
    """
    partitioned = checkpointed(
        rows.repartitionByRange(*by, order).withColumn("_run", spark_partition_id())
    )
    run_totals = partitioned.groupBy(*by, "_run").agg(
        *(F.sum(column).alias(total) for total, column in totals.items())
    )
    running_window = (
        Window.partitionBy(*by, "_run")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (col(total) + F.sum(column).over(running_window)).alias(total)
        for total, column in totals.items()
    ]
    offsets = run_totals.withColumns(
        {total: _exclusive_running_sum(total, by, ["_run"]) for total in totals}
    )
    joined = partitioned.join(broadcast(checkpointed(offsets)), [*by, "_run"])
    return joined.select(*rows.columns, *running_sums)


def values_at_ranks(rows: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """Return the exact values of a non-null integer column at the given zero-based ranks.

    Uses radix selection, so the input rows are never sorted or shuffled. Each pass counts the values matching
    the bit prefixes found so far, and later passes skip most of a Parquet table using its min/max statistics.
    """
    if not ranks:
        return []
    value = col(column).cast("bigint")
    min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
    searches = [(min_value, max_value, rank) for rank in ranks]
    shift = (max_value - min_value).bit_length()
    while shift > 0:
        shift = max(shift - BITS_PER_PASS, 0)
        predicate = " OR ".join(
            f"`{column}` BETWEEN {low}L AND {high}L" for low, high, _ in searches
        )
        counts = sorted(
            rows.filter(predicate).groupBy(shiftright(value, shift)).count().collect()
        )
        searches = [_narrow_search_range(search, counts, shift) for search in searches]
    return [low for low, _, _ in searches]


def _narrow_search_range(
    search: tuple[int, int, int], counts: Sequence[tuple[int, int]], shift: int
) -> tuple[int, int, int]:
    """Return the bounds of the bucket containing the target rank, and the rank relative to that bucket."""
    low, high, rank = search
    buckets, sizes = zip(
        *(
            (bucket, size)
            for bucket, size in counts
            if low >> shift <= bucket <= high >> shift
        )
    )
    offsets = [0, *accumulate(sizes)]
    if not 0 <= rank < offsets[-1]:
        raise IndexError(f"There is no rank {rank} among {offsets[-1]} values.")
    index = bisect_right(offsets, rank) - 1
    return (
        buckets[index] << shift,
        ((buckets[index] + 1) << shift) - 1,
        rank - offsets[index],
    )


def _compute_run_offsets(
    rows: DataFrame,
    by: Sequence[str],
    run_keys: Sequence[str],
    order: Sequence[str | Column] = (),
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a sequential ``_place`` ID per run, and each run's ``_shift`` offset from ID to row number.

    ``keep`` materializes the rows so that counting and numbering see the same runs even if executors are added
    or lost in between. A checkpoint preserves partition order; a stored table is much smaller.
    """
    indexed = keep(rows.withColumn("_place", monotonically_increasing_id()))
    run_stats = indexed.groupBy(*by, *run_keys).agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    offset = _exclusive_running_sum("_size", by, [*order, *run_keys]) - col("_first")
    return indexed, run_stats.select(*by, *run_keys, offset.alias("_shift"))


def _exclusive_running_sum(
    column: str, by: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Sum a column over all preceding runs in the group. Expects a table with one row per run."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))
