"""Jobs that clean, join, sort, split and weight rows before feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from convlift.functions.labels import LABEL_CUTOFF
from convlift.operators.clicks import (
    DIMENSION_KEYS,
    filter_mature_clicks,
    with_attributes,
)
from convlift.operators.dedup import first_non_null_per_key
from convlift.operators.joins import anti_join
from convlift.operators.ordering import sort_with_position, with_position
from convlift.operators.sampling import (
    DEFAULT_SEED,
    shuffled,
    split_name_by_position,
    with_class_weights,
    with_ordered_split,
)
from convlift.plans.inputs import read_clicks_with_app, dimension
from convlift.sources.tables import read_table, get_schema


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user profiles by ``userID``, keeping the first non-null value of each column."""
    return first_non_null_per_key(
        read_table(spark, data_dir, "user_profiles"), ["userID"]
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled click to the unencoded attributes of its user, ad, placement and app."""
    dimensions = {table: dimension(spark, data_dir, table) for table in DIMENSION_KEYS}
    columns = dict.fromkeys(
        name
        for table in ("train_clicks", *DIMENSION_KEYS)
        for name in get_schema(table).names
    )
    return with_attributes(read_clicks_with_app(spark, data_dir), dimensions).select(
        *columns
    )


def drop_immature_negatives(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Remove the negatives whose conversions may not have arrived yet, and renumber the remaining clicks."""
    clicks_df = filter_mature_clicks(
        read_table(spark, data_dir, "train_clicks"), cutoff
    ).select("row_id", "label", "clickTime")
    return with_position(clicks_df, ["row_id"]).select(
        "row_id", "row_position", "label", "clickTime"
    )


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test clicks whose ``instanceID`` has no matching sparse sample, renumbered in log order."""
    clicks_df = read_table(spark, data_dir, "test_clicks")
    unmatched_df = anti_join(
        clicks_df, read_table(spark, data_dir, "libsvm_samples").select("instanceID")
    )
    return with_position(unmatched_df, ["row_id"]).select(
        "row_id", "row_position", *clicks_df.drop("row_id").columns
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the install log by install time, user and app, with nulls last."""
    installs_df = read_table(spark, data_dir, "user_app_actions")
    sort_keys = [
        asc_nulls_last(column) for column in ("installTime", "userID", "appID")
    ]
    return sort_with_position(installs_df, sort_keys).select(
        "sort_position", *installs_df.columns
    )


def ordered_split(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF, keep: float = 0.8
) -> DataFrame:
    """Assign the first ``keep`` fraction of the training clicks to 'train' and the rest to 'test', without a shuffle."""
    clicks_df = filter_mature_clicks(
        read_table(spark, data_dir, "train_clicks"), cutoff
    ).select("row_id", "label")
    return with_ordered_split(clicks_df, ("train", "test"), [keep])


def train_eval_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = LABEL_CUTOFF,
    keep: float = 0.85,
) -> DataFrame:
    """Split the training clicks into 'train', 'eval' and 'test' in log order.

    Clicks after the first ``keep`` fraction go to 'test'. The rest are split into 'train' and 'eval'
    by the same fraction.
    """
    clicks_df = drop_immature_negatives(spark, data_dir, cutoff=cutoff)
    split_name = split_name_by_position(
        clicks_df.count(), ("train", "eval", "test"), (keep, keep)
    )
    return clicks_df.select(
        "row_id", "label", "row_position", split_name.alias("split_name")
    )


def shuffle_rows(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the labelled clicks. The order is deterministic for a given seed, regardless of storage layout."""
    clicks_df = read_table(spark, data_dir, "train_clicks")
    return shuffled(clicks_df, ["row_id"], seed).select(
        "row_id", "shuffle_position", *clicks_df.drop("row_id").columns
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Weight the training clicks so that the positive and negative classes have equal total weight."""
    clicks_df = filter_mature_clicks(
        read_table(spark, data_dir, "train_clicks"), cutoff
    )
    return with_class_weights(clicks_df.select("row_id", "label"))
