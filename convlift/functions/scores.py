"""Numeric column expressions for model scores and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    nanvl,
    try_divide,
    when,
)

# Clipping margin that keeps probabilities away from 0 and 1 to avoid log(0).
EPSILON = 1e-15


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def is_evaluable(label_column: str = "label", score_column: str = "prob") -> Column:
    """Check whether a row has a 0/1 label and a finite score. The result is never null."""
    return coalesce(
        col(label_column).isin(0, 1) & is_finite(col(score_column)), lit(False)
    )


def clip_probability(score: Column) -> Column:
    """Clip a score to ``[EPSILON, 1 - EPSILON]``. Null and NaN return null instead of being clipped."""
    return when(
        ~isnan(score) & score.isNotNull(),
        least(greatest(score, lit(EPSILON)), lit(1 - EPSILON)),
    )


def log_loss_sum(
    positive_count: Column, negative_count: Column, score: Column
) -> Column:
    """Compute the total log loss for a group of positive and negative rows with the same score."""
    clipped = clip_probability(score)
    return -(positive_count * log(clipped) + negative_count * log(1 - clipped))


def positive_class(class_scores: Column) -> Column:
    """Return the positive-class score (index 1), or null if it is missing or NaN."""
    return nan_to_null(get(class_scores, 1))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
