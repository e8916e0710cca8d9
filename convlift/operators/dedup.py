"""Deduplication by key. Both strategies use aggregates, so hot keys are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, when


def first_non_null(column: str, order: str = "row_id") -> Column:
    """Return an aggregate expression for a column's first non-null value by ``order``."""
    return min_by(column, when(col(column).isNotNull(), col(order)))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, order: str = "row_id"
) -> DataFrame:
    """Return the first row per non-null key by the unique ``order``, null values included, plus any ``extra_aggs``.

    Each aggregate shuffles its own copy of ``order``, so multiple columns are packed into a single struct.
    Streaming queries aggregate each column separately to match the state schema in their checkpoints.
    """
    columns = [column for column in df.columns if column not in (*keys, order)]
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    if df.isStreaming or len(columns) < 2:
        return grouped.agg(
            *(min_by(column, order).alias(column) for column in columns), *extra_aggs
        )
    first_rows = grouped.agg(
        min_by(struct(*columns), order).alias("_first"), *extra_aggs
    )
    return first_rows.select(
        *keys, "_first.*", *first_rows.drop(*keys, "_first").columns
    )


def first_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return each column's first non-null value per non-null key. An output row may combine several input rows."""
    agg_exprs = [
        first_non_null(column, order).alias(column)
        for column in df.columns
        if column not in (*keys, order)
    ]
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*agg_exprs)
