"""Dataset splitting, cross-validation folds, shuffling and class balancing.

Ordered splits avoid numbering or shuffling the rows. They look up the few ``row_id`` values at the split
boundaries and compare each row against them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from convlift.functions.labels import is_negative, is_positive
from convlift.operators.ordering import values_at_ranks, with_position

DEFAULT_SEED = 123
DEFAULT_NUM_FOLDS = 5

# Minimum label value for a row to be oversampled.
OVERSAMPLE_LABEL_THRESHOLD = 0.99
# Rows that need more copies than this are replicated across multiple tasks.
COPIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class ClassCounts:
    """Total and per-class row counts."""

    rows: int
    positives: int
    negatives: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassCounts:
        """Compute the class counts of a labelled DataFrame."""
        return cls(*labelled_df.agg(*class_count_columns()).first())

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the classes, or 1 if there are no positives."""
        return self.negatives / self.positives if self.positives else 1.0

    def require_both(self, dataset_name: str) -> None:
        """Raise ``ValueError`` unless both classes are present."""
        if not (self.positives and self.negatives):
            raise ValueError(
                f"{dataset_name} must hold both classes, but there are {self.positives} positives "
                f"and {self.negatives} negatives."
            )


def class_count_columns() -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``positives`` and ``negatives``."""
    return [
        count("*").alias("row_count"),
        count_if(is_positive()).alias("positives"),
        count_if(is_negative()).alias("negatives"),
    ]


def with_class_weights(
    labelled_df: DataFrame, counts: ClassCounts | None = None
) -> DataFrame:
    """Add ``weight``: the negative-to-positive ratio for positive rows, and 1 otherwise."""
    weight = (counts or ClassCounts.of(labelled_df)).positive_weight
    return labelled_df.withColumn("weight", when(is_positive(), weight).otherwise(1.0))


def compute_split_boundaries(row_count: int, fractions: Sequence[float]) -> list[int]:
    """Return the start position of each ordered split after the first.

    The first value in ``fractions`` is the fraction of rows before the last split; the next is applied to
    those rows, and so on. For example, ``fractions=(0.85, 0.85)`` splits 100 rows into 72, 13 and 15.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"Shares must lie between 0 and 1, unlike {fractions}.")
    boundaries = [row_count]
    for fraction in fractions:
        boundaries.insert(0, math.floor(fraction * boundaries[0]))
    return boundaries[:-1]


def with_ordered_split(
    df: DataFrame, split_names: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Add ``split_name`` by splitting in ``row_id`` order at the positions from `compute_split_boundaries`."""
    row_count = df.count()
    return df.withColumn(
        "split_name",
        _bucket_by_row_id(
            df, row_count, split_names, compute_split_boundaries(row_count, fractions)
        ),
    )


def split_name_by_position(
    row_count: int, split_names: Sequence[str], fractions: Sequence[float]
) -> Column:
    """Return the split name `with_ordered_split` would assign, for rows that already have a ``row_position``."""
    return _bucket_by_boundaries(
        "row_position", split_names, compute_split_boundaries(row_count, fractions)
    )


def with_consecutive_folds(
    df: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting into equal-sized folds in ``row_id`` order. The first folds take the remainder."""
    row_count = df.count()
    fold_size, remainder = divmod(row_count, num_folds)
    boundaries = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    return df.withColumn(
        "fold", _bucket_by_row_id(df, row_count, range(num_folds), boundaries)
    )


def with_random_folds(
    df: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` from a seeded hash of ``row_id``."""
    return df.withColumn(
        "fold", pmod(xxhash64(lit(seed), "row_id"), lit(num_folds)).cast("int")
    )


def shuffled(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    output_col: str = "shuffle_position",
) -> DataFrame:
    """Randomly order and number the rows. The order depends only on the seed and the unique key ``key_cols``."""
    return with_position(df, [xxhash64(lit(seed), *key_cols), *key_cols], output_col)


def oversample_positives(labelled_df: DataFrame) -> DataFrame:
    """Add ``floor(other rows / positives)`` copies of each positive row. ``copy_no`` is 0 for the originals."""
    should_oversample = col("label") >= OVERSAMPLE_LABEL_THRESHOLD
    row_count, positives = labelled_df.agg(
        count("*"), count_if(should_oversample)
    ).first()
    num_copies = (row_count - positives) // positives if positives else 0

    max_copy_no = when(should_oversample, num_copies).otherwise(0)
    blocks_df = labelled_df.withColumn(
        "_first", explode(sequence(lit(0), max_copy_no, lit(COPIES_PER_BLOCK)))
    )
    if num_copies >= COPIES_PER_BLOCK:
        blocks_df = blocks_df.repartition("row_id", "_first")
    copy_numbers = sequence(
        "_first", least(col("_first") + COPIES_PER_BLOCK - 1, max_copy_no)
    )
    return blocks_df.withColumn("copy_no", explode(copy_numbers)).drop("_first")


def _bucket_by_row_id(
    df: DataFrame, row_count: int, buckets: Sequence, boundaries: Sequence[int]
) -> Column:
    """Return each row's bucket, given the ascending start positions of all buckets after the first."""
    boundary_ids = values_at_ranks(
        df, "row_id", [start for start in boundaries if start < row_count]
    )
    return _bucket_by_boundaries(
        "row_id", buckets[: len(buckets) - boundaries.count(row_count)], boundary_ids
    )


def _bucket_by_boundaries(
    column: str, buckets: Sequence, lower_bounds: Sequence[int]
) -> Column:
    bucket_expr = lit(buckets[0])
    for bucket, lower_bound in zip(buckets[1:], lower_bounds, strict=True):
        bucket_expr = when(col(column) >= lower_bound, bucket).otherwise(bucket_expr)
    return bucket_expr
