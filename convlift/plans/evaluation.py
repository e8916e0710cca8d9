"""Jobs that build evaluation reports and prediction exports from the score log of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from convlift.functions.clock import day_of
from convlift.functions.scores import (
    clip_probability,
    is_evaluable,
    nan_to_null,
    positive_class,
)
from convlift.operators import metrics
from convlift.operators.ordering import align_by_position
from convlift.plans.inputs import dimension
from convlift.sources.exports import (
    deduplicate_scores,
    read_partitioned_scores,
    write_partitioned_scores,
)
from convlift.sources.store import Store
from convlift.sources.tables import read_table

MODEL_KEYS = ["model_name"]


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log loss and counts of evaluated rows, skipped rows, positives and non-zero scores per model."""
    return metrics.summarize_scores(
        _read_scored_clicks(spark, data_dir), MODEL_KEYS, metrics.STANDARD_REPORT
    )


def threshold_report(
    spark: SparkSession, data_dir: str, *, threshold: float = metrics.DECISION_THRESHOLD
) -> DataFrame:
    """Count the clicks and conversions on each side of a decision threshold, per model."""
    return metrics.summarize_scores(
        _read_scored_clicks(spark, data_dir),
        MODEL_KEYS,
        metrics.THRESHOLD_REPORT,
        threshold,
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean squared error, mean absolute error and accuracy per model."""
    return metrics.summarize_scores(
        _read_scored_clicks(spark, data_dir), MODEL_KEYS, metrics.ERROR_REPORT
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model."""
    return metrics.ranking_metrics(
        _read_scored_clicks(spark, data_dir), MODEL_KEYS
    ).select(*MODEL_KEYS, "positives", "negatives", "auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and day in a single pass, accurate to within 0.004."""
    return metrics.approximate_auc(
        _read_scored_clicks(spark, data_dir).withColumn("click_day", day_of()),
        [*MODEL_KEYS, "click_day"],
    )


def placement_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calibration and ranking metrics per model and placement to show where a model underperforms."""
    group_keys = [*MODEL_KEYS, "positionID"]
    metrics_df = metrics.ranking_metrics(
        _read_scored_clicks(spark, data_dir).filter(is_evaluable()), group_keys
    )
    row_count = (col("positives") + col("negatives")).alias("row_count")
    enriched = metrics_df.join(
        dimension(spark, data_dir, "ad_positions"), "positionID", "left"
    )
    return enriched.select(
        *group_keys,
        "sitesetID",
        "positionType",
        row_count,
        "positives",
        "mean_prob",
        "log_loss",
        "auc",
    )


def positive_class_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the positive-class probability from binary classifier outputs, both raw and clipped for log loss."""
    prob = positive_class(col("class_scores"))
    predictions = _read_scored_clicks(spark, data_dir).filter(
        col("class_scores").isNotNull()
    )
    return predictions.select(
        "row_id",
        "instanceID",
        prob.alias("prob"),
        clip_probability(prob).alias("clipped_prob"),
    )


def row_aligned_join(
    spark: SparkSession,
    data_dir: str,
    *,
    samples_of: str = "squared_trees",
    scores_of: str = "network",
) -> DataFrame:
    """Join one model's scores to another's samples by row position and flag whether the instance IDs match."""
    scored_clicks = _read_scored_clicks(spark, data_dir)
    samples = scored_clicks.filter(col("model_name") == samples_of).select(
        "row_id", "instanceID", "label"
    )
    scores = scored_clicks.filter(col("model_name") == scores_of).select(
        "row_id",
        col("instanceID").alias("scored_instance"),
        nan_to_null(col("prob")).alias("prob"),
    )
    same_instance = (col("scored_instance") == col("instanceID")).alias("same_instance")
    return align_by_position(samples, scores).select(
        "row_position", *samples.columns, "prob", same_instance
    )


def prediction_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export each model's scores to CSV, deduplicated and sorted by instance ID, and read them back."""
    store = Store(spark, store_dir)
    write_partitioned_scores(
        store,
        "exports/predictions",
        deduplicate_scores(_read_scored_clicks(spark, data_dir), MODEL_KEYS),
        "model_name",
    )
    return read_partitioned_scores(store, "exports/predictions", "model_name")


def _read_scored_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_clicks")
