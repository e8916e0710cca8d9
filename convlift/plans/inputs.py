"""Source table readers for jobs that scan their inputs once and persist nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convlift.operators.clicks import deduplicate_dimension, with_app_id
from convlift.sources.tables import read_table


def dimension(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dimension table, deduplicated to one row per key."""
    return deduplicate_dimension(read_table(spark, data_dir, table), table)


def read_clicks_with_app(
    spark: SparkSession, data_dir: str, table: str = "train_clicks"
) -> DataFrame:
    """Read a full click log and add each click's ``appID``."""
    return with_app_id(
        read_table(spark, data_dir, table), dimension(spark, data_dir, "ad_creatives")
    )
