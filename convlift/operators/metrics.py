"""Evaluation metrics for scored rows with ``label`` and ``prob`` columns.

A row is evaluated only if its label is 0 or 1 and its score is finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    try_divide,
    when,
)

from convlift.functions.scores import is_evaluable, log_loss_sum
from convlift.runtime import coalesce_for_sketches

DECISION_THRESHOLD = 0.6

STANDARD_REPORT = (
    "row_count",
    "skipped_rows",
    "positives",
    "nonzero_scores",
    "log_loss",
)
THRESHOLD_REPORT = (
    "row_count",
    "at_or_above",
    "below",
    "positives_at_or_above",
    "positives_below",
    "log_loss",
)
ERROR_REPORT = ("row_count", "mse", "mae", "accuracy")


def summarize_scores(
    scored: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``metrics`` per group in one batch or streaming aggregation. Groups with no valid rows are kept."""
    masked = scored.select(
        *by,
        *(when(is_evaluable(), col(name)).alias(name) for name in ("label", "prob")),
    )
    label, prob = col("label"), col("prob")
    is_positive = label == 1
    meets_threshold = prob >= threshold
    metric_exprs = {
        "row_count": count(label),
        "skipped_rows": count_if(label.isNull()),
        "positives": count_if(is_positive),
        "nonzero_scores": count_if(prob != 0),
        "at_or_above": count_if(meets_threshold),
        "below": count_if(~meets_threshold),
        "positives_at_or_above": count_if(is_positive & meets_threshold),
        "positives_below": count_if(is_positive & ~meets_threshold),
        "log_loss": avg(log_loss_sum(label, 1 - label, prob)),
        "mse": avg((label - prob) * (label - prob)),
        "mae": avg(F.abs(label - prob)),
        "accuracy": avg(((prob > 0.5) == is_positive).cast("double")),
    }
    return masked.groupBy(*by).agg(
        *(metric_exprs[name].alias(name) for name in metrics)
    )


def ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives``, exact ``auc``, ``mean_prob`` and ``log_loss`` per group.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting as half, and is null
    if either class is missing. To avoid materializing pairs or sorting a group in a single task, rows are
    aggregated by score and the distinct scores are range-partitioned. Pairs are then counted within each
    range, and across ranges using the range totals.
    """
    is_valid, prob = is_evaluable(), col("prob")
    per_score = scored.groupBy(*by, when(is_valid, prob).alias("prob")).agg(
        count_if(is_valid & (col("label") == 1)).alias("positives"),
        count_if(is_valid & (col("label") == 0)).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    partitioned = per_score.repartitionByRange(*by, "prob").withColumns(
        {
            "score_range": spark_partition_id(),
            "right_pairs": _tied_pairs(),
            "prob_sum": prob * (positives + negatives),
            "loss_sum": log_loss_sum(positives, negatives, prob),
        }
    )
    per_range = _merge_score_ranges(partitioned, [*by, "score_range"], "prob")
    return _merge_score_ranges(per_range, by, "score_range").select(
        *by,
        positives,
        negatives,
        _auc_from_pairs().alias("auc"),
        try_divide("prob_sum", positives + negatives).alias("mean_prob"),
        try_divide("loss_sum", positives + negatives).alias("log_loss"),
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` within ``max_error`` per group, in one pass without a sort.

    Each class is summarized by evenly spaced score quantiles. The AUC error is bounded by the approximation
    error of the two distributions, regardless of the score range or the number of ties.
    """
    num_quantiles = round(2 / max_error)
    quantile_levels = expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles}d' for index in range(num_quantiles))})"
    )
    sketches = coalesce_for_sketches(scored.filter(is_evaluable())).groupBy(
        *by, "label"
    )
    sketches = sketches.agg(
        count("*").alias("rows"),
        percentile_approx("prob", quantile_levels, 4 * num_quantiles).alias("probs"),
    )

    # Quantiles have equal weight within a class. Only the first contributes the class's row count.
    quantiles = sketches.select(
        *by, "label", "rows", posexplode("probs").alias("point", "prob")
    )
    is_positive = col("label") == 1
    class_size = when(col("point") == 0, col("rows")).otherwise(0)
    per_score = quantiles.groupBy(*by, "prob").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(when(is_positive, class_size).otherwise(0)).alias("positive_rows"),
        F.sum(when(~is_positive, class_size).otherwise(0)).alias("negative_rows"),
    )
    merged = _merge_score_ranges(
        per_score.withColumn("right_pairs", _tied_pairs()), by, "prob"
    )
    counts = [
        col("positive_rows").alias("positives"),
        col("negative_rows").alias("negatives"),
    ]
    return merged.select(*by, *counts, _auc_from_pairs().alias("auc"))


def _tied_pairs() -> Column:
    return col("positives") * (col("negatives") / 2)


def _auc_from_pairs() -> Column:
    return try_divide("right_pairs", col("positives").cast("double") * col("negatives"))


def _merge_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Sum each group's disjoint score ranges. A range's positives outrank the negatives of all lower ranges."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    pair_counts = score_ranges.withColumn(
        "right_pairs", col("right_pairs") + col("positives") * negatives_below
    )
    return pair_counts.groupBy(*by).agg(
        *(
            F.sum(name).alias(name)
            for name in score_ranges.columns
            if name not in (*by, order)
        )
    )
