import pytest
from pyspark.sql.functions import expr

from convlift import runtime
from convlift.operators.clicks import filter_mature_clicks
from convlift.operators.dedup import first_non_null_per_key, first_row_per_key
from convlift.operators.installs import USER_APP_KEYS, install_history, installed_flag
from convlift.operators.joins import (
    SHUFFLE_REUSE_CONF,
    anti_join,
    semi_join,
    lookup,
    lookup_each,
    lookup_or_zero,
)
from convlift.runtime import session_settings, create_small_dataframe
from tests.support import (
    LARGE_TABLE_SETTINGS,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


def make_skewed_clicks(spark):
    """Create clicks where a third of the rows share one hot key and another third have a null key."""
    return spark.range(60_000).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(
        lookup(
            make_skewed_clicks(spark),
            create_small_dataframe(spark, [(7, 1)], "key bigint, value int"),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark, as_if_large):
    clicks_df = make_skewed_clicks(spark)
    lookup_df = spark.range(30_000).selectExpr("int(id) AS key", "-id AS value")
    joined_df = lookup(clicks_df, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_fraction(joined_df) < 0.2
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        clicks_df.join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_lookup_scales_partition_count_with_input_size(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(runtime, "SHUFFLED_VALUES_PER_TASK", 1500)
    clicks_df = make_skewed_clicks(spark)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(clicks_df, lookup_df, ["key"])
    assert get_max_partition_fraction(joined_df) < 0.05
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        clicks_df.join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_semi_join_ignores_duplicate_and_null_keys(spark, as_if_large):
    keys_df = create_small_dataframe(spark, zip([7, 7, 4, None]), "key bigint")
    assert collect_sorted_rows(
        semi_join(make_skewed_clicks(spark), keys_df).groupBy("key").count()
    ) == [(4, 1), (7, 20_001)]


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_SETTINGS])
def test_filter_results_are_independent_of_join_strategy(spark, settings):
    events = [(1, 10, 5), (1, 11, 5), (2, None, 5)]
    installs_df = create_small_dataframe(
        spark, events, "userID bigint, appID bigint, installTime int"
    )
    apps_df = create_small_dataframe(spark, zip([10, 10, None]), "appID bigint")
    with session_settings(spark, settings):
        assert collect_sorted_rows(
            install_history(installs_df.limit(0), installs_df, apps_df)
        ) == [(1, 10, 5)]
        assert collect_sorted_rows(anti_join(installs_df, apps_df)) == [
            (1, 11, 5),
            (2, None, 5),
        ]


def test_lookup_or_zero_fills_unmatched_rows_and_preserves_null_keys(spark):
    clicks_df = create_small_dataframe(
        spark, [(1, 5), (1, 6), (None, 5)], "userID bigint, clickTime int"
    )
    features_df = create_small_dataframe(
        spark,
        [(1, 5, 0.5), (None, 5, 0.9)],
        "userID bigint, clickTime int, ratio double",
    )
    joined_df = lookup_or_zero(clicks_df, features_df, ["userID", "clickTime"])
    assert collect_sorted_rows(joined_df) == [
        (None, 5, False, 0.0),
        (1, 5, True, 0.5),
        (1, 6, False, 0.0),
    ]


def test_first_row_keeps_nulls_and_first_non_null_skips_them(spark):
    df = create_small_dataframe(
        spark,
        [(9, 1, 5, 2), (3, 1, None, 1), (1, None, 7, 7)],
        "row_id bigint, key int, a int, b int",
    )
    assert collect_sorted_rows(first_row_per_key(df, ["key"])) == [(1, None, 1)]
    assert collect_sorted_rows(first_non_null_per_key(df, ["key"])) == [(1, 5, 1)]


def test_filter_mature_clicks_drops_only_recent_negatives(spark):
    clicks_df = create_small_dataframe(
        spark,
        [(262359, 0), (270000, 0), (270000, 1), (280000, None)],
        "clickTime int, label int",
    )
    assert collect_sorted_rows(filter_mature_clicks(clicks_df)) == [
        (262359, 0),
        (270000, 1),
        (280000, None),
    ]


def test_installed_flag_boundary_conditions(spark):
    key_schema = "userID bigint, appID bigint"
    snapshot_df = create_small_dataframe(spark, [(1, 10), (1, 10)], key_schema)
    events_df = create_small_dataframe(
        spark,
        [(2, 10, 170500), (2, 10, 170100), (3, 10, None)],
        f"{key_schema}, installTime int",
    )
    expected = [
        (1, 10, -(2**31), 1, 1),
        (2, None, 170200, 0, 0),
        (2, 10, 170059, 0, 0),
        (2, 10, 170100, 1, 0),
        (2, 10, 170101, 1, 1),
        (3, 10, 170100, 0, 0),
    ]
    clicks_df = create_small_dataframe(spark, expected, f"{key_schema}, clickTime int")
    history_df = install_history(snapshot_df, events_df, creatives=snapshot_df)
    flags_df = lookup(clicks_df, history_df, USER_APP_KEYS).select(
        *clicks_df.columns, installed_flag(), installed_flag(strict=True)
    )
    assert collect_sorted_rows(flags_df) == expected


@pytest.mark.parametrize(
    ("time", "shuffles"),
    [("nullif(id % 997, 0)", 3), ("if(id % 2 = 0, 5, id % 997)", 4)],
)
def test_lookup_each_reuses_shuffle_unless_time_key_is_skewed(
    spark, as_if_large, monkeypatch, time, shuffles
):
    monkeypatch.setattr(runtime, "SHUFFLED_VALUES_PER_TASK", 3000)
    df = spark.range(60_000).selectExpr(
        "id AS row_id", f"{time} AS time", "id % 7 AS a", "nullif(id % 5, 1) AS b"
    )
    ids_df = spark.range(3000)
    lookup_dfs = {
        key: ids_df.selectExpr(
            "id div 4 AS time", f"id % 4 AS {key}", f"id AS of_{key}"
        )
        for key in "ab"
    }
    expected_df = df.join(lookup_dfs["a"], ["time", "a"], "left").join(
        lookup_dfs["b"], ["time", "b"], "left"
    )
    with session_settings(spark, SHUFFLE_REUSE_CONF):
        joined_df = lookup_each(df, lookup_dfs, "time", keys_from=df)
        assert (
            get_physical_plan(joined_df).count("Exchange hashpartitioning") == shuffles
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            expected_df, *df.columns, "of_a", "of_b"
        )


def test_lookup_reuses_shuffle_for_finer_grained_table(spark, as_if_large):
    clicks_df = make_skewed_clicks(spark).withColumn(
        "item", expr("nullif(row_id % 5, 4)")
    )
    lookup_df = spark.range(40_000).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )
    item_lookup_df = spark.range(150_000).selectExpr(
        "nullif(id div 3, 0) AS key", "int(nullif(id % 3, 2)) AS item", "id"
    )
    combined_df = lookup(
        clicks_df, lookup_df, ["key"], finer=(item_lookup_df, ["key", "item"])
    )
    chained_df = lookup(
        lookup(clicks_df, item_lookup_df, ["key", "item"]), lookup_df, ["key"]
    )
    assert get_physical_plan(combined_df).count("Exchange hashpartitioning") == 2
    assert (combined_df.dtypes, collect_sorted_rows(combined_df)) == (
        chained_df.dtypes,
        collect_sorted_rows(chained_df),
    )
    assert get_max_partition_fraction(combined_df) < 0.25
