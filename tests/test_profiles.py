"""Test that approximate data profiles match exact results within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from convlift.operators import profile
from convlift.plans import insights
from convlift.plans.insights_sql import EXACT_DAILY_USERS
from convlift.runtime import create_small_dataframe
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_test_data_dir,
)


@pytest.fixture(params=["supplied", "awkward_data", "empty_data"])
def data_dir(request):
    return (
        get_test_data_dir("sf0.01")
        if request.param == "supplied"
        else request.getfixturevalue(request.param)
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    clicks = run_sql(data_dir, "SELECT * EXCLUDE (row_id) FROM train_clicks")
    column_stats = insights.describe_table_approx(spark, data_dir).collect()
    assert [row.column_name for row in column_stats] == clicks.column_names
    for row in column_stats:
        values = clicks[row.column_name].drop_null().to_numpy()
        if len(values) == 0:
            assert row[1:] == (0, *[None] * 7)
            continue
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean, row.stddev) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        for name, quantile in profile.QUARTILES.items():
            assert row[name] in values
            assert np.sum(values < row[name]) <= (quantile + 0.001) * len(values) + 1
            assert np.sum(values <= row[name]) >= (quantile - 0.001) * len(values) - 1


def test_approximate_quartiles_preserve_bigint_precision(spark):
    ids_df = spark.range(2**62, 2**62 + 101)
    assert profile.describe_approx(ids_df, ["id"]).first()[-3:] == (
        2**62 + 25,
        2**62 + 50,
        2**62 + 75,
    )


def test_frequent_keys_are_exactly_those_meeting_min_support(spark, data_dir):
    clicks = run_sql(
        data_dir, "SELECT userID, creativeID, positionID FROM train_clicks"
    )
    expected = [
        (column, value, count)
        for column in clicks.column_names
        for value, count in Counter(clicks[column].drop_null().to_pylist()).items()
        if count >= 0.005 * clicks.num_rows
    ]
    assert collect_sorted_rows(
        insights.frequent_keys_approx(spark, data_dir)
    ) == sorted(expected)


def test_approximate_daily_distinct_users_are_within_five_percent(spark, data_dir):
    exact_rows = collect_sorted_rows(
        spark.createDataFrame(run_sql(data_dir, EXACT_DAILY_USERS))
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert (
        collect_sorted_rows(insights.distinct_users_approx(spark, data_dir)) == expected
    )


def test_exact_quartiles_interpolate_and_handle_single_value_and_all_null_columns(
    spark,
):
    df = create_small_dataframe(
        spark,
        [(1, 5, None), (2, None, None), (4, None, None), (8, None, None)],
        "a int, b int, c int",
    )
    quartiles = collect_sorted_rows(
        profile.describe_exact(df, df.columns), "column_name", *profile.QUARTILES
    )
    assert quartiles == [("a", 1.75, 3, 5), ("b", 5, 5, 5), ("c", None, None, None)]


@pytest.mark.parametrize("count", [0, 50])
def test_columnar_and_row_based_feature_statistics_match(spark, count):
    feature_names = [f"f{index}" for index in range(20)]
    df = spark.range(count).selectExpr(
        *(f"double(id % {index + 1} - 2) AS f{index}" for index in range(20))
    )
    columnar_stats_df = profile.feature_statistics(df, feature_names, columnar=True)
    assert "UDF" not in get_physical_plan(columnar_stats_df)
    stats_dfs = columnar_stats_df, profile.feature_statistics(df, feature_names)
    stats_arrays = [
        np.array(collect_sorted_rows(stats_df.drop("feature_name")), float)
        for stats_df in stats_dfs
    ]
    np.testing.assert_allclose(*stats_arrays, rtol=0, atol=1e-12)
