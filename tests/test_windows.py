import pytest

from convlift import runtime
from convlift.operators import windows
from convlift.plans.history import ad_history_windows
from convlift.plans.history_sql import AD_HISTORY_WINDOWS
from convlift.runtime import create_small_dataframe
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

CLICKS = [
    (1, 170000, 0),
    (1, 170000, 1),
    (2, 170000, 0),
    (1, 170030, 0),
    (2, 170100, 1),
    (3, 172350, 0),
    (1, 180010, 1),
]


def make_clicks(spark, rows):
    return create_small_dataframe(
        spark, rows, "userID bigint, clickTime int, label int"
    )


def user_traffic(spark, rows):
    return windows.aggregate_distinct_traffic(
        windows.aggregate_by_minute(make_clicks(spark, rows), ["userID"])
    )


def compute_user_history(spark, rows, widths=(60,)):
    return windows.with_entity_history(
        windows.aggregate_by_minute(make_clicks(spark, rows), ["userID"]),
        ["userID"],
        widths,
    )


def test_packed_time_window_excludes_lower_bound_and_stops_at_midnight(spark):
    volume_df = windows.compute_trailing_volume(
        user_traffic(spark, CLICKS), [100]
    ).drop("width")
    assert collect_sorted_rows(volume_df) == [
        (170000, 2, 1),
        (170030, 3, 1),
        (170100, 2, 1),
        (172350, 1, 0),
        (180010, 1, 1),
    ]


def test_traffic_ratios_are_normalized_by_max_window_volume(spark):
    ratios = collect_sorted_rows(
        windows.compute_traffic_ratios(user_traffic(spark, CLICKS), [100])
    )
    assert ratios == [
        (170000, 2 / 3, 1),
        (170030, 1, 1),
        (170100, 2 / 3, 1),
        (172350, 1 / 3, 0),
        (180010, 1 / 3, 1),
    ]


def test_window_starting_before_time_zero_is_not_normalized(spark):
    traffic_df = user_traffic(spark, [(1, 10, 0), (2, 10, 0), (3, 200, 0)])
    assert collect_sorted_rows(windows.compute_traffic_ratios(traffic_df, [100])) == [
        (10, 2.0, 0.0),
        (200, 0.5, 0.0),
    ]


def test_ratio_lookup_rows_do_not_affect_traffic_history(spark):
    lookup_times_df = make_clicks(
        spark, [(9, 170045, 1)] * 50 + [(9, 170000, 1), (9, 310000, 1), (9, 999999, 1)]
    )
    ratios_df = windows.compute_traffic_ratios(
        user_traffic(spark, CLICKS), [100], at=lookup_times_df
    )
    assert collect_sorted_rows(ratios_df) == [
        (170000, 2 / 3, 1),
        (170045, 1, 1),
        (310000, 0, 0),
    ]


def test_min_max_scale_maps_constant_series_to_zero(spark):
    series_df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (2, 1), (2, 2), (2, 5)], "width int, x int"
    )
    scaled_df = windows.min_max_scale(series_df, ["width"], {"scaled": "x"})
    assert collect_sorted_rows(scaled_df, "width", "scaled") == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 0.25),
        (2, 1),
    ]


def test_history_counts_only_prior_minutes_per_user_and_crosses_midnight(spark):
    history_df = compute_user_history(spark, [*CLICKS, (3, 180050, 0)]).filter(
        "clicks_60 > 0"
    )
    actual = collect_sorted_rows(
        history_df, "userID", "clickTime", *windows.history_column_names([60])
    )
    assert actual == [
        (1, 170030, 2, 1, 0.5),
        (2, 170100, 1, 0, 0.0),
        (3, 180050, 1, 0, 0.0),
    ]


def test_future_labels_do_not_leak_into_history(spark):
    flipped_clicks = [
        (user_id, time, 1 - label if time >= 170030 else label)
        for user_id, time, label in CLICKS
    ]
    original_df, flipped_df = (
        compute_user_history(spark, rows).filter("clickTime <= 170030")
        for rows in (CLICKS, flipped_clicks)
    )
    assert collect_sorted_rows(original_df.drop("label_sum")) == collect_sorted_rows(
        flipped_df.drop("label_sum")
    )


def test_all_history_widths_share_one_window_operator(spark):
    assert (
        get_physical_plan(
            compute_user_history(spark, CLICKS, windows.MINUTE_WIDTHS)
        ).count("Window [")
        == 1
    )


@pytest.mark.parametrize("widths", [[], [60, 0]])
def test_rejects_empty_or_zero_window_widths(spark, widths):
    with pytest.raises(ValueError, match="at least 1"):
        compute_user_history(spark, CLICKS, widths)


def test_history_partition_count_scales_with_input_size(
    spark, planted_data, monkeypatch
):
    monkeypatch.setattr(runtime, "SHUFFLED_VALUES_PER_TASK", 500)
    result_df = ad_history_windows(spark, planted_data)
    assert result_df.rdd.getNumPartitions() > 5 * runtime.get_shuffle_partitions(spark)
    assert_same_table(result_df, run_sql(planted_data, AD_HISTORY_WINDOWS))
