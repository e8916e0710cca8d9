"""Jobs for data profiling, pre-build data quality checks and conversion breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from convlift.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    day_of,
    elapsed_minutes,
    is_valid_time,
)
from convlift.functions.labels import LABEL_CUTOFF, is_immature
from convlift.operators import profile
from convlift.operators.clicks import CLICK_TABLES, DIMENSION_KEYS, filter_mature_clicks
from convlift.operators.installs import USER_APP_KEYS, install_history, installed_flag
from convlift.operators.joins import lookup
from convlift.operators.sampling import class_count_columns
from convlift.plans.build import INSTALL_SOURCES, FeatureBuild
from convlift.plans.features import union_train_test
from convlift.plans.inputs import read_clicks_with_app, dimension
from convlift.runtime import checkpointed, coalesce_for_sketches, ensure_min_partitions
from convlift.sources.tables import read_table

DELAY_LIMITS = {
    "within_hour": MINUTES_PER_HOUR,
    "within_day": MINUTES_PER_DAY,
    "within_4_days": 4 * MINUTES_PER_DAY,
}


def conversion_by_install_and_siteset(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Compute conversion rates by site set and by whether the user already has the advertised app installed."""
    clicks_df = filter_mature_clicks(read_clicks_with_app(spark, data_dir), cutoff)
    installs_df = install_history(
        *(read_table(spark, data_dir, table) for table in INSTALL_SOURCES)
    )
    flagged_df = lookup(clicks_df, installs_df, USER_APP_KEYS).withColumn(
        "installed", installed_flag().cast("int")
    )
    enriched_df = lookup(
        flagged_df,
        dimension(spark, data_dir, "ad_positions"),
        ["positionID"],
        keys_from=clicks_df,
    )
    grouped = enriched_df.groupBy("installed", "sitesetID")
    return _with_conversion_rate(
        grouped.agg(
            count("*").alias("click_count"), F.sum("label").alias("conversions")
        )
    )


def conversion_by_audience(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Compute conversion rates by app category, gender and age band for clicks before the label cutoff.

    Clicks are pre-aggregated by user and app category before the join to user profiles. This limits skew
    from highly active users and reduces the exact distinct user count to a plain count.
    """
    pre_cutoff_df = read_clicks_with_app(spark, data_dir).filter(
        col("clickTime") < cutoff
    )
    user_totals_df = (
        lookup(pre_cutoff_df, dimension(spark, data_dir, "app_categories"), ["appID"])
        .groupBy("userID", "appCategory_lv1")
        .agg(count("*").alias("click_count"), F.sum("label").alias("conversions"))
    )
    age_band = (10 * floor(col("age") / 10)).try_cast("int").alias("age_band")
    audience_totals_df = (
        user_totals_df.join(
            dimension(spark, data_dir, "user_profiles"), "userID", "left"
        )
        .groupBy("appCategory_lv1", "gender", age_band)
        .agg(
            F.sum("click_count").alias("click_count"),
            count("userID").alias("user_count"),
            F.sum("conversions").alias("conversions"),
        )
    )
    return _with_conversion_rate(audience_totals_df)


def label_maturity(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Summarize conversion delays by click day to help choose the label cutoff."""
    is_converted = col("label") == 1
    delay_minutes = elapsed_minutes("conversionTime") - elapsed_minutes()
    clicks_df = read_table(spark, data_dir, "train_clicks").filter(is_valid_time())
    delays_df = clicks_df.withColumn(
        "delay",
        when(
            is_converted & is_valid_time("conversionTime") & (delay_minutes >= 0),
            delay_minutes,
        ),
    )
    return delays_df.groupBy(day_of().alias("click_day")).agg(
        count("*").alias("click_count"),
        count_if(is_converted).alias("conversions"),
        (count_if(is_converted) / count("*")).alias("conversion_rate"),
        count_if(is_immature(cutoff)).alias("immature_negatives"),
        count_if(is_converted & col("delay").isNull()).alias("undated"),
        *(
            count_if(col("delay") <= limit).alias(name)
            for name, limit in DELAY_LIMITS.items()
        ),
        avg("delay").alias("mean_delay"),
    )


def dataset_summary(
    spark: SparkSession, data_dir: str, *, cutoff: int = LABEL_CUTOFF
) -> DataFrame:
    """Report the row count, class counts and class ratio of the training clicks before and after label cleaning."""
    clicks_df = read_table(spark, data_dir, "train_clicks")
    raw_counts_df, cleaned_counts_df = (
        df.agg(lit(stage).alias("stage"), *class_count_columns())
        for stage, df in (
            ("raw", clicks_df),
            ("cleaned", filter_mature_clicks(clicks_df, cutoff)),
        )
    )
    return raw_counts_df.union(cleaned_counts_df).withColumn(
        "scale_pos_weight", try_divide("negatives", "positives")
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks in both logs whose join key is missing from or duplicated in each dimension table."""
    dimensions_by_key = {
        key: read_table(spark, data_dir, table) for table, key in DIMENSION_KEYS.items()
    }
    click_logs = (
        read_clicks_with_app(spark, data_dir, table) for table in CLICK_TABLES.values()
    )
    coverage_df = union_train_test(
        *(
            profile.lookup_coverage(clicks_df, dimensions_by_key)
            for clicks_df in click_logs
        )
    )
    table_names_by_key = {key: table for table, key in DIMENSION_KEYS.items()}
    return coverage_df.replace(
        table_names_by_key, subset="column_name"
    ).withColumnRenamed("column_name", "lookup_table")


def value_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "user_profiles",
    columns: Sequence[str] = ("hometown",),
) -> DataFrame:
    """Compute value frequencies for ``columns``, most frequent first. Defaults to user hometowns."""
    frequencies_df = profile.value_frequencies(
        read_table(spark, data_dir, table), columns
    )
    return frequencies_df.withColumn("row_count", col("row_count").cast("double"))


def describe_table(
    spark: SparkSession, data_dir: str, *, table: str = "user_profiles"
) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of every integer column."""
    df = read_table(spark, data_dir, table)
    return profile.describe_exact(df, _integer_columns(df))


def describe_table_approx(
    spark: SparkSession, data_dir: str, *, table: str = "train_clicks"
) -> DataFrame:
    """Profile every integer column of a table in one pass, with approximate quartiles."""
    df = ensure_min_partitions(read_table(spark, data_dir, table))
    return profile.describe_approx(df, _integer_columns(df))


def frequent_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find hot keys: users, creatives and placements that each account for at least ``share`` of the click log."""
    clicks_df = read_table(spark, data_dir, "train_clicks")
    hot_keys_df = profile.frequent_values(
        clicks_df, ["userID", "creativeID", "positionID"], share
    )
    return hot_keys_df.toDF("column_name", "key_value", "row_estimate")


def distinct_users_approx(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.01
) -> DataFrame:
    """Estimate distinct users per app and click day, with ``relative_error`` as the relative standard error."""
    user_estimate = approx_count_distinct("userID", relative_error)
    grouped = coalesce_for_sketches(read_clicks_with_app(spark, data_dir)).groupBy(
        "appID", day_of().alias("click_day")
    )
    return grouped.agg(
        count("*").alias("click_count"), user_estimate.alias("user_estimate")
    )


def feature_extrema(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report per-feature and overall ranges of the training matrix, to check before fitting a scale-sensitive model."""
    build = FeatureBuild(spark, data_dir, store_dir)
    stats_df = profile.feature_statistics(
        build.view(build.training_set()), build.layout.names
    )
    ranges_df = checkpointed(stats_df.select("feature_name", "min_value", "max_value"))
    matrix_min, matrix_max = ranges_df.agg(
        F.min("min_value"), F.max("max_value")
    ).first()
    return ranges_df.withColumns(
        {
            "is_constant": col("min_value") == col("max_value"),
            "matrix_min": lit(matrix_min).cast("double"),
            "matrix_max": lit(matrix_max).cast("double"),
        }
    )


def _integer_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if dtype in ("int", "bigint") and name != "row_id"
    ]


def _with_conversion_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "conversion_rate", col("conversions") / col("click_count")
    )
