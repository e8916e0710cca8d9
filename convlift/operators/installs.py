"""Install history: the earliest install time per user and app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from convlift.functions.encoders import indicator
from convlift.operators.joins import semi_join

USER_APP_KEYS = ["userID", "appID"]

# Sentinel install time for the undated snapshot, earlier than any 32-bit click time.
SNAPSHOT_INSTALL_TIME = -(2**31) - 1


def first_installs(events: DataFrame) -> DataFrame:
    """Return the earliest ``installTime`` (null if undated) and the ``install_rows`` count per user and app."""
    valid_events = events.dropna(subset=USER_APP_KEYS)
    return valid_events.groupBy(*USER_APP_KEYS).agg(
        F.min("installTime").alias("installTime"), count("*").alias("install_rows")
    )


def snapshot_to_events(snapshot: DataFrame) -> DataFrame:
    """Convert the undated snapshot to install events that precede every click."""
    return snapshot.select(
        *USER_APP_KEYS, lit(SNAPSHOT_INSTALL_TIME).alias("installTime")
    )


def install_history(
    snapshot: DataFrame, events: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Merge the snapshot and the events, keeping the earliest ``installTime`` per user and app.

    With one row per pair, a point-in-time install check needs only an equi-join and a comparison.
    """
    installs = snapshot_to_events(snapshot).unionByName(
        events.select(*USER_APP_KEYS, "installTime")
    )
    return first_installs(filter_advertised_apps(installs, creatives)).drop(
        "install_rows"
    )


def filter_advertised_apps(installs: DataFrame, creatives: DataFrame) -> DataFrame:
    """Keep only installs of advertised apps, since no click can reference any other app."""
    return semi_join(installs, creatives.select("appID"))


def installed_flag(*, strict: bool = False) -> Column:
    """Return 1.0 if the joined ``installTime`` is at or before ``clickTime``, else 0.0.

    An install in the same minute as the click may be that click's conversion. ``strict`` excludes it.
    """
    install_time = col("installTime")
    click_time = col("clickTime")
    return indicator(
        install_time < click_time if strict else install_time <= click_time
    )
