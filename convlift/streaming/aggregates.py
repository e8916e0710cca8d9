"""Stateful streaming aggregations. Spark manages the state, and updated groups are upserted.

Each job takes a stream and a store, processes the available data (see `run_stream`), and returns its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from convlift.functions.clock import hour_of
from convlift.operators.installs import USER_APP_KEYS, first_installs
from convlift.operators.metrics import STANDARD_REPORT, summarize_scores
from convlift.sources.store import Store
from convlift.sources.tables import SCHEMAS
from convlift.streaming.runner import run_stream
from convlift.streaming.tables import UpsertTable

MINUTE_COUNTS_SCHEMA = (
    "clickTime int, click_count bigint, user_count bigint, label_sum bigint"
)
HOURLY_REPORT_SCHEMA = (
    "model_name string, click_hour int, row_count bigint, skipped_rows bigint, positives bigint, "
    "nonzero_scores bigint, log_loss double"
)

# Salting spreads the deduplication of a hot key across up to this many tasks.
DEDUP_SALT_BUCKETS = 64


def track_minute_counts(
    clicks: DataFrame, store: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain click, exact distinct user and conversion counts per click time."""
    user_minutes = _deduplicate_stream(clicks.select("clickTime", "userID").dropna())
    counts = (
        clicks.selectExpr(
            "clickTime", "1 AS click_count", "0 AS user_count", "label AS label_sum"
        )
        .union(user_minutes.selectExpr("clickTime", "0", "1", "0"))
        .groupBy("clickTime")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("click_count", "user_count", "label_sum")
            )
        )
    )
    table = UpsertTable(store, "minute_counts", MINUTE_COUNTS_SCHEMA, ["clickTime"])
    run_stream(counts, store, "minute_counts", table.write, every)
    return table.read()


def track_earliest_installs(
    installs: DataFrame, store: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain the earliest install time per user and app, regardless of how late events arrive."""
    table = UpsertTable(
        store, "earliest_installs", SCHEMAS["user_app_actions"], USER_APP_KEYS
    )
    run_stream(
        first_installs(installs).drop("install_rows"),
        store,
        "earliest_installs",
        table.write,
        every,
    )
    return table.read()


def track_prediction_report(
    scored_clicks: DataFrame, store: Store, *, every: str | None = None
) -> DataFrame:
    """Maintain log loss and the counts of rows, positives and non-zero scores per model and click hour."""
    group_cols = ["model_name", "click_hour"]
    report = summarize_scores(
        scored_clicks.withColumn("click_hour", hour_of()), group_cols, STANDARD_REPORT
    )
    table = UpsertTable(store, "hourly_report", HOURLY_REPORT_SCHEMA, group_cols)
    run_stream(report, store, "hourly_report", table.write, every)
    return table.read()


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, using salting to avoid skew.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    Deduplicating within salt buckets first leaves at most one copy per bucket for the final pass.
    """
    salted_df = df.withColumn("lane", spark_partition_id() % DEDUP_SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("lane").dropDuplicates()
