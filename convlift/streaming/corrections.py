"""Streaming features that are corrected when late events arrive.

Previously written rows can change, and the number of rows per key is unbounded, so the output tables
serve as the state. Each micro-batch reads the affected partitions (user buckets or days), filters them to
the matching rows, and upserts those that change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, xxhash64

from convlift.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    elapsed_minutes,
    is_valid_time,
)
from convlift.operators.clicks import with_app_id
from convlift.operators.installs import (
    USER_APP_KEYS,
    first_installs,
    installed_flag,
    filter_advertised_apps,
    snapshot_to_events,
)
from convlift.operators.joins import semi_join, lookup
from convlift.operators.windows import (
    MEASURES,
    aggregate_by_minute,
    with_entity_history,
)
from convlift.plans.build import FeatureBuild
from convlift.runtime import cached, can_broadcast
from convlift.sources.store import Store
from convlift.sources.tables import SCHEMAS
from convlift.streaming.runner import run_stream
from convlift.streaming.tables import UpsertTable

RECENT_WIDTHS = (MINUTES_PER_HOUR, MINUTES_PER_DAY)
USER_BUCKETS = 16

USER_MINUTE_KEYS = ["userID", "clickTime"]
FLAGGED_CLICKS_SCHEMA = (
    "row_id bigint, userID bigint, appID bigint, clickTime int, installed double"
)


def track_installed_flags(
    clicks: DataFrame,
    installs: DataFrame,
    build: FeatureBuild,
    *,
    num_buckets: int = USER_BUCKETS,
    every: str | None = None,
) -> DataFrame:
    """Flag incoming clicks whose user had already installed the app, and update flags for late install events.

    ``build`` provides the store, the creatives and the undated install snapshot. Install events are retained
    for all apps, since an app may be advertised only after its installs were processed. The tables are
    hash-partitioned by user into ``num_buckets`` buckets; this number must not change over the stream's lifetime.
    """
    store = build.store
    creatives = build.load(build.dimension("ad_creatives"))
    snapshot = build.load(
        build.stage(
            "advertised_snapshot",
            ["user_installedapps", "ad_creatives"],
            lambda: filter_advertised_apps(
                build.source("user_installedapps"), creatives
            )
            .dropna()
            .distinct(),
        )
    )
    bucket = pmod(xxhash64("userID"), lit(num_buckets))
    installs_table = UpsertTable(
        store,
        "flag_installs",
        SCHEMAS["user_app_actions"],
        USER_APP_KEYS,
        section=bucket,
    )
    flags_table = UpsertTable(
        store, "installed_flags", FLAGGED_CLICKS_SCHEMA, ["row_id"], section=bucket
    )

    def read_matching_rows(table: UpsertTable, df: DataFrame, before: int) -> DataFrame:
        return table.read(
            before=before,
            matching=df.select(*USER_APP_KEYS),
            sections=_collect_distinct(df, bucket),
        )

    def upsert_installs(events: DataFrame, batch_id: int) -> DataFrame:
        dated_installs = events.select(*installs_table.columns).dropna()
        existing_installs = read_matching_rows(installs_table, dated_installs, batch_id)
        return installs_table.write(
            first_installs(existing_installs.unionByName(dated_installs)), batch_id
        )

    def flag_new_clicks(batch_clicks: DataFrame, batch_id: int) -> DataFrame:
        new_clicks = with_app_id(
            batch_clicks.select("row_id", "userID", "creativeID", "clickTime"),
            creatives,
        )
        # For a large batch, a semi-join on its user-app pairs would shuffle more data than it saves.
        filter_keys = (
            new_clicks.select(*USER_APP_KEYS)
            if can_broadcast(batch_clicks)
            else creatives.select("appID")
        )
        dated_installs = installs_table.read(
            before=batch_id + 1,
            matching=filter_keys,
            sections=_collect_distinct(batch_clicks, bucket),
        )
        snapshot_installs = snapshot_to_events(semi_join(snapshot, filter_keys))
        return _with_installed_flag(
            new_clicks, first_installs(snapshot_installs.unionByName(dated_installs))
        )

    def correct_existing_flags(updated_installs: DataFrame, batch_id: int) -> DataFrame:
        unflagged_clicks = read_matching_rows(
            flags_table, updated_installs, batch_id
        ).filter(col("installed") == 0)
        return _with_installed_flag(unflagged_clicks, updated_installs).filter(
            col("installed") == 1
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_click = col("row_id").isNotNull()
        with cached(batch):
            corrected_flags = correct_existing_flags(
                upsert_installs(batch.filter(~is_click), batch_id), batch_id
            )
            flags_table.write(
                flag_new_clicks(batch.filter(is_click), batch_id).union(
                    corrected_flags
                ),
                batch_id,
            )

    run_stream(
        clicks.unionByName(installs, allowMissingColumns=True),
        store,
        "installed_flags",
        process_batch,
        every,
    )
    return flags_table.read().drop("clickTime")


def track_user_history(
    clicks: DataFrame,
    store: Store,
    *,
    widths: Sequence[int] = RECENT_WIDTHS,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's rolling clicks, conversions and conversion rate for every minute in which they clicked.

    A click affects its user's rows for the following ``max(widths)`` minutes, and recomputing them requires
    a lookback of the same length. Rows outside that range are neither reprocessed nor rewritten.
    """
    feature_ddl = "".join(
        f", clicks_{width} bigint, conversions_{width} bigint, rate_{width} double"
        for width in widths
    )
    schema = f"userID bigint, clickTime int, click_count bigint, label_sum bigint{feature_ddl}"
    minute = elapsed_minutes()
    max_width = max(widths)
    measures = list(MEASURES.values())
    table = UpsertTable(
        store, "user_history", schema, USER_MINUTE_KEYS, section=_minute_to_day(minute)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_by_minute(batch.filter(is_valid_time()), ["userID"])
        ) as batch_counts:
            affected_ranges = batch_counts.groupBy("userID").agg(
                F.min(minute).alias("first"), (F.max(minute) + max_width).alias("last")
            )
            days = _collect_distinct(
                affected_ranges,
                explode(
                    sequence(
                        _minute_to_day(col("first") - max_width),
                        _minute_to_day(col("last")),
                    )
                ),
            )
            counts = (
                table.read(
                    before=batch_id,
                    matching=batch_counts.select("userID"),
                    sections=days,
                )
                .select(*batch_counts.columns)
                .union(batch_counts)
                .join(affected_ranges, "userID")
                .filter(minute.between(col("first") - max_width, col("last")))
                .groupBy(*USER_MINUTE_KEYS, "first")
                .agg(*(F.sum(name).alias(name) for name in measures))
            )
            table.write(
                with_entity_history(counts, ["userID"], widths).filter(
                    minute >= col("first")
                ),
                batch_id,
            )

    run_stream(
        clicks.select(*USER_MINUTE_KEYS, "label"),
        store,
        "user_history",
        process_batch,
        every,
    )
    return table.read().drop(*measures)


def _minute_to_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _collect_distinct(df: DataFrame, partition_expr: Column) -> list[int]:
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def _with_installed_flag(clicks: DataFrame, install_history: DataFrame) -> DataFrame:
    return lookup(clicks, install_history, USER_APP_KEYS).select(
        "row_id", *USER_APP_KEYS, "clickTime", installed_flag().alias("installed")
    )
