"""Streaming jobs that compute feature rows and scores for incoming clicks, reusing the batch feature code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlift.models.loading import load_model
from convlift.operators.clicks import with_app_id
from convlift.operators.dedup import first_row_per_key
from convlift.operators.vectors import to_dense_vectors
from convlift.plans.build import FeatureBuild
from convlift.plans.learning_data import SCORING_COLUMNS
from convlift.plans.scoring import SERVING_MODEL
from convlift.runtime import SHUFFLE_CLEANUP_SETTINGS, cached, session_settings
from convlift.streaming.runner import run_stream
from convlift.streaming.tables import AppendTable, UpsertTable

SCORING_KEYS_SCHEMA = (
    "row_id bigint, label int, creativeID bigint, userID bigint, positionID bigint, appID bigint, "
    "clickTime int, instanceID bigint"
)
INSTANCE_SCORES_SCHEMA = "instanceID bigint, row_id bigint, prob double"


def track_scoring_rows(
    clicks: DataFrame, build: FeatureBuild, *, every: str | None = None
) -> DataFrame:
    """Append a feature row for each incoming click. These clicks never contribute to historical features."""
    _materialize_serving_stages(build)
    feature_ddl = "".join(f", `{name}` double" for name in build.layout.names)
    table = AppendTable(build.store, "scoring_rows", SCORING_KEYS_SCHEMA + feature_ddl)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _build_serving_rows(build, batch) as features_df:
            table.write(features_df, batch_id)

    run_stream(clicks, build.store, "scoring_rows", process_batch, every)
    return table.read()


def track_click_scores(
    clicks: DataFrame,
    build: FeatureBuild,
    *,
    model_name: str = SERVING_MODEL,
    every: str | None = None,
) -> DataFrame:
    """Maintain one score per instance by applying a saved model to its row with the lowest ``row_id``."""
    model = load_model(build.store, model_name)
    _materialize_serving_stages(build)
    table = UpsertTable(
        build.store, "click_scores", INSTANCE_SCORES_SCHEMA, ["instanceID"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _build_serving_rows(build, batch) as features_df:
            table.write(
                model.score(
                    to_dense_vectors(features_df, build.layout.names, SCORING_COLUMNS)
                ),
                batch_id,
            )

    deduplicated_clicks = first_row_per_key(
        clicks, ["instanceID"], F.min("row_id").alias("row_id")
    )
    run_stream(deduplicated_clicks, build.store, "click_scores", process_batch, every)
    return table.read()


def _materialize_serving_stages(build: FeatureBuild) -> None:
    with session_settings(build.spark, SHUFFLE_CLEANUP_SETTINGS):
        build.load_all(*build.serving_stages())


@contextmanager
def _build_serving_rows(build: FeatureBuild, batch: DataFrame) -> Iterator[DataFrame]:
    with cached(
        with_app_id(batch, build.load(build.dimension("ad_creatives")))
    ) as clicks:
        features_df = build.serving_rows(clicks)
        with session_settings(features_df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            yield features_df
