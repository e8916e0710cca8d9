"""Jobs that compute historical aggregates: per-minute traffic, trailing windows and per-entity history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from convlift.functions.clock import is_valid_time
from convlift.functions.labels import LABEL_CUTOFF
from convlift.operators import windows
from convlift.operators.clicks import (
    ENTITY_KEYS,
    filter_mature_clicks,
    explode_by_entity,
)
from convlift.operators.installs import first_installs
from convlift.operators.joins import lookup_or_zero
from convlift.operators.layouts import window_tag
from convlift.operators.ordering import with_running_totals
from convlift.operators.windows import MINUTE_WIDTHS, PACKED_WIDTHS, SHORT_PACKED_WIDTHS
from convlift.plans.build import FeatureBuild
from convlift.plans.inputs import read_clicks_with_app
from convlift.runtime import (
    repartition_by_keys,
    run_concurrently,
    estimate_num_partitions,
)
from convlift.sources.tables import read_table

ENTITY_COLUMNS = ["entity", "entity_id"]


def earliest_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest install time and the number of install records per user and app."""
    return first_installs(read_table(spark, data_dir, "user_app_actions"))


def entity_minute_rollup(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Count mature training clicks and sum their labels per user and minute."""
    return windows.aggregate_by_minute(
        filter_mature_clicks(read_table(spark, data_dir, "train_clicks"), cutoff),
        ["userID"],
    )


def cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training clicks and conversions per minute, with running totals."""
    traffic = windows.aggregate_by_minute(read_table(spark, data_dir, "train_clicks"))
    total_columns = {"running_clicks": "click_count", "running_label_sum": "label_sum"}
    return with_running_totals(traffic, "clickTime", total_columns)


def trailing_counts(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = PACKED_WIDTHS
) -> DataFrame:
    """Compute raw and min-max scaled trailing click and conversion counts per click time and window width."""
    volume = windows.compute_trailing_volume(
        windows.aggregate_by_minute(read_table(spark, data_dir, "train_clicks")), widths
    )
    return windows.min_max_scale(
        volume, ["width"], {"click_scaled": "click_count", "label_scaled": "label_sum"}
    )


def slide_features_global(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
    widths: Sequence[int] = PACKED_WIDTHS,
) -> DataFrame:
    """Build the 22 traffic ratio features used for training, for each user and minute with a click.

    The ratios are aggregated over all users, so they are stored once per click time and joined at read time.
    """
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff, widths=widths)
    return _load_entity_windows(build, "user", window_tag("user"))


def slide_features_all_keys(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
    widths: Sequence[int] = SHORT_PACKED_WIDTHS,
) -> DataFrame:
    """Build training traffic ratios from distinct counts of each entity type: user, placement, creative and app."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff, widths=widths)
    return _union_across_entities(spark, partial(_load_entity_windows, build))


def slide_features_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
    widths: Sequence[int] = SHORT_PACKED_WIDTHS,
) -> DataFrame:
    """Build traffic ratios from raw training click counts for each entity and minute in the scoring set."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff, widths=widths)
    return _union_across_entities(spark, partial(scoring_windows, build))


def entity_time_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Join stored user window features to scoring clicks on exact user and minute, and flag matched rows."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    clicks = build.source("test_clicks").select("row_id", "userID", "clickTime")
    return join_entity_windows(build, clicks, "user", window_tag("user"))


def user_history_windows(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = MINUTE_WIDTHS
) -> DataFrame:
    """Compute each user's prior clicks, conversions and conversion rate as of every minute they clicked."""
    return _history(read_table(spark, data_dir, "train_clicks"), ["userID"], widths)


def ad_history_windows(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = MINUTE_WIDTHS
) -> DataFrame:
    """Compute prior clicks, conversions and conversion rate for each placement, creative and app."""
    clicks = explode_by_entity(
        read_clicks_with_app(spark, data_dir),
        ["position", "creative", "app"],
        ["clickTime", "label"],
    )
    return _history(clicks, ENTITY_COLUMNS, widths)


def scoring_history_windows(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = MINUTE_WIDTHS
) -> DataFrame:
    """Look up point-in-time user, placement and app history in the training log for each scoring click."""
    return _lookup_click_history(
        read_clicks_with_app(spark, data_dir),
        read_clicks_with_app(spark, data_dir, "test_clicks"),
        widths,
    )


def training_history_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = LABEL_CUTOFF,
    widths: Sequence[int] = MINUTE_WIDTHS,
) -> DataFrame:
    """Compute the same history features as `scoring_history_windows` for each mature training click."""
    train_clicks = read_clicks_with_app(spark, data_dir)
    return _lookup_click_history(
        train_clicks, filter_mature_clicks(train_clicks, cutoff), widths
    )


def scoring_windows(build: FeatureBuild, entity: str) -> DataFrame:
    """Return traffic ratios from raw training click counts for each entity ID and minute in the scoring set."""
    sources = ["train_clicks", "test_clicks"]
    stage_params = {"cutoff": build.cutoff, "widths": build.widths}

    def compute_ratios() -> DataFrame:
        return windows.compute_traffic_ratios(
            build.load(build.traffic(None)),
            build.widths,
            at=build.source("test_clicks"),
        )

    def compute_entity_windows() -> DataFrame:
        stages = build.clicks("test"), build.stage(
            "scoring_windows", sources, compute_ratios, **stage_params
        )
        clicks, ratios = build.load_all(*stages)
        active_minutes = (
            clicks.filter(is_valid_time())
            .select(ENTITY_KEYS[entity], "clickTime")
            .dropna()
            .distinct()
        )
        return windows.join_ratios_by_time(active_minutes, ratios)

    stage = build.stage(
        f"{entity}_scoring_windows",
        [*sources, "ad_creatives"],
        compute_entity_windows,
        **stage_params,
    )
    return build.load(stage)


def join_entity_windows(
    build: FeatureBuild, rows: DataFrame, entity: str, tag: str = ""
) -> DataFrame:
    """Join training traffic ratios on entity ID and minute, adding ``matched`` and zero-filling unmatched rows."""
    join_keys = [ENTITY_KEYS[entity], "clickTime"]
    active_minutes = build.load(build.active_minutes(entity))
    ratios = build.load(build.window_ratios(entity, tag))
    flagged_rows = lookup_or_zero(rows, active_minutes.select(*join_keys), join_keys)
    ratio_columns = ratios.drop("clickTime").columns
    return windows.join_ratios_by_time(
        flagged_rows, ratios, only_where=col("matched")
    ).fillna(0.0, ratio_columns)


def _load_entity_windows(build: FeatureBuild, entity: str, tag: str = "") -> DataFrame:
    active_minutes = build.load(build.active_minutes(entity)).select(
        ENTITY_KEYS[entity], "clickTime"
    )
    return windows.join_ratios_by_time(
        active_minutes, build.load(build.window_ratios(entity, tag))
    )


def _union_across_entities(
    spark: SparkSession, table_of: Callable[[str], DataFrame]
) -> DataFrame:
    def load_entity_table(entity: str) -> DataFrame:
        table = table_of(entity).withColumnRenamed(ENTITY_KEYS[entity], "entity_id")
        return table.select(lit(entity).alias("entity"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(load_entity_table, entity) for entity in ENTITY_KEYS]
        ),
    )


def _lookup_click_history(
    train_clicks: DataFrame, clicks: DataFrame, widths: Sequence[int]
) -> DataFrame:
    entities = ["user", "position", "app"]
    entity_clicks = explode_by_entity(clicks, entities, ["row_id", "clickTime"])
    history = windows.compute_history_as_of(
        explode_by_entity(train_clicks, entities, ["clickTime", "label"]),
        entity_clicks,
        ENTITY_COLUMNS,
        widths,
    )
    return lookup_or_zero(entity_clicks, history, [*ENTITY_COLUMNS, "clickTime"]).drop(
        "clickTime", "matched"
    )


def _history(
    clicks: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Compute trailing-window history features per key and minute.

    Large inputs are repartitioned before aggregation so that no task holds the per-minute groups of a whole file split.
    """
    valid_clicks = (
        clicks.select(*keys, "clickTime", "label")
        .filter(is_valid_time())
        .dropna(subset=list(keys))
    )
    num_partitions = estimate_num_partitions(valid_clicks, valid_clicks.count())
    rollup = windows.aggregate_by_minute(
        repartition_by_keys(valid_clicks, num_partitions, *keys, "clickTime"), keys
    )
    return windows.with_entity_history(
        repartition_by_keys(rollup, num_partitions, *keys), keys, widths
    ).drop(*windows.MEASURES.values())
