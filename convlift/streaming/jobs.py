"""Directory-based entry points for the streaming jobs, with the same interface as the batch jobs.

A streaming source is a ``<table>.parquet`` directory in ``data_dir`` to which Parquet files are added. Each
run processes the files added since the previous run and returns the current result. If ``every`` is set to a
trigger interval such as '1 minute', the job keeps running and polls for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convlift.functions.labels import LABEL_CUTOFF
from convlift.plans.build import FeatureBuild
from convlift.plans.scoring import SERVING_MODEL, build_for_model
from convlift.sources.store import Store
from convlift.streaming import aggregates, corrections, serving
from convlift.streaming.runner import read_table_stream


def follow_minute_counts(
    spark: SparkSession, data_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain per-minute click, user and conversion counts from the training click stream."""
    clicks = read_table_stream(spark, data_dir, "train_clicks")
    return aggregates.track_minute_counts(clicks, Store(spark, store_dir), every=every)


def follow_installs(
    spark: SparkSession, data_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain the earliest install time per user and app from the install event stream."""
    installs = read_table_stream(spark, data_dir, "user_app_actions")
    return aggregates.track_earliest_installs(
        installs, Store(spark, store_dir), every=every
    )


def follow_installed_flags(
    spark: SparkSession, data_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Flag incoming training clicks whose user already had the app, and correct flags for late install events."""
    clicks, installs = (
        read_table_stream(spark, data_dir, table)
        for table in ("train_clicks", "user_app_actions")
    )
    return corrections.track_installed_flags(
        clicks, installs, FeatureBuild(spark, data_dir, store_dir), every=every
    )


def follow_user_history(
    spark: SparkSession, data_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain each user's rolling one-hour and one-day clicks and conversions from the training click stream."""
    clicks = read_table_stream(spark, data_dir, "train_clicks")
    return corrections.track_user_history(clicks, Store(spark, store_dir), every=every)


def follow_scoring_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    cutoff: int = LABEL_CUTOFF,
    every: str | None = None,
) -> DataFrame:
    """Build feature rows for scoring from the test click stream."""
    clicks = read_table_stream(spark, data_dir, "test_clicks")
    return serving.track_scoring_rows(
        clicks, FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff), every=every
    )


def follow_click_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    model_name: str = SERVING_MODEL,
    every: str | None = None,
) -> DataFrame:
    """Score incoming test clicks with a saved model and its feature settings, keeping one score per instance."""
    clicks = read_table_stream(spark, data_dir, "test_clicks")
    build = build_for_model(spark, data_dir, store_dir, model_name)
    return serving.track_click_scores(clicks, build, model_name=model_name, every=every)


def follow_predictions(
    spark: SparkSession, data_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Monitor each model's hourly log loss from the stream of scored, labelled clicks."""
    scored_clicks = read_table_stream(spark, data_dir, "scored_clicks")
    return aggregates.track_prediction_report(
        scored_clicks, Store(spark, store_dir), every=every
    )
