"""Operators for the click log and its four dimension tables: user, ad, placement and app."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from convlift.functions.encoders import split_category_levels
from convlift.functions.labels import LABEL_CUTOFF, is_immature
from convlift.operators.dedup import first_non_null, first_row_per_key
from convlift.operators.installs import USER_APP_KEYS
from convlift.operators.joins import lookup
from convlift.operators.layouts import matched_key_column

# Maps each dimension table to its join key in the click log.
DIMENSION_KEYS = {
    "user_profiles": "userID",
    "ad_creatives": "creativeID",
    "ad_positions": "positionID",
    "app_categories": "appID",
}

# Maps each entity whose clicks can be tracked over time to its ID column in the click log.
ENTITY_KEYS = {
    "user": "userID",
    "position": "positionID",
    "creative": "creativeID",
    "app": "appID",
}

# Click log table for each dataset split.
CLICK_TABLES = {"train": "train_clicks", "test": "test_clicks"}


def filter_mature_clicks(clicks: DataFrame, cutoff: int = LABEL_CUTOFF) -> DataFrame:
    """Drop negatives at or after ``cutoff``, since their conversions may still arrive. Keep all positives."""
    return clicks.filter(
        ~is_immature(cutoff) | col("label").isNull() | col("clickTime").isNull()
    )


def deduplicate_dimension(df: DataFrame, table: str) -> DataFrame:
    """Keep the first row per key of a dimension table, so duplicate keys cannot cause join fan-out.

    Also adds ``known_age`` (the first non-null age) for users and the two category levels for apps.
    """
    keys = [DIMENSION_KEYS[table]]
    if table == "user_profiles":
        return first_row_per_key(df, keys, first_non_null("age").alias("known_age"))
    if table == "app_categories":
        return first_row_per_key(df, keys).withColumns(split_category_levels())
    return first_row_per_key(df, keys)


def with_app_id(clicks: DataFrame, creatives: DataFrame) -> DataFrame:
    """Add the advertised ``appID`` to each click from the deduplicated creatives."""
    return lookup(clicks, creatives.select("creativeID", "appID"), ["creativeID"])


def with_attributes(
    clicks: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    keys_from: DataFrame | None = None,
    installs: DataFrame | None = None,
) -> DataFrame:
    """Join deduplicated dimensions, keyed by table name, to clicks that already have ``appID``.

    Each join also adds its `matched_key_column`. The user table, the only one that grows with the log, is
    joined first so the clicks are shuffled while still narrow. See `lookup` for ``keys_from``. If given,
    ``installs`` (one row per user and app) is joined together with the user table.
    """
    joined = clicks
    for table, key in DIMENSION_KEYS.items():
        if table in dimensions:
            attributes = [
                column
                for column in dimensions[table].columns
                if column not in clicks.columns
            ]
            dimension_df = dimensions[table].select(
                key, col(key).alias(matched_key_column(key)), *attributes
            )
            finer = (
                (installs, USER_APP_KEYS)
                if installs is not None and table == "user_profiles"
                else None
            )
            joined = lookup(
                joined,
                dimension_df,
                [key],
                keys_from=clicks if keys_from is None else keys_from,
                finer=finer,
            )
    return joined


def explode_by_entity(
    clicks: DataFrame, entities: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per click and entity, with the ``keep`` columns, ``entity`` and ``entity_id``."""
    id_columns = [col(ENTITY_KEYS[entity]).alias(entity) for entity in entities]
    return clicks.unpivot(list(keep), id_columns, "entity", "entity_id")
