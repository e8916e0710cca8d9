from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, desc

from convlift.operators import ordering
from convlift.runtime import create_small_dataframe
from tests.support import get_max_partition_fraction, collect_sorted_rows


def test_positions_are_consecutive_across_partitions_and_restart_per_group(
    spark, as_if_large
):
    df = spark.range(1000).selectExpr(
        "id * 37 % 1000 AS value", "if(id < 900, 'big', 'small') AS file"
    )
    numbered_df = ordering.with_position(df, [desc("value")], by=["file"])
    assert get_max_partition_fraction(numbered_df) < 0.25
    for file, row_count in (("big", 900), ("small", 100)):
        sorted_rows = collect_sorted_rows(
            numbered_df.filter(col("file") == file), "value", "row_position"
        )
        assert [position for _, position in reversed(sorted_rows)] == list(
            range(row_count)
        )


def test_sort_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, 4000, id) AS value")
    numbered_df = ordering.sort_with_position(df, [asc("value")])
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert collect_sorted_rows(numbered_df, "sort_position", "value") == list(
        enumerate(value for (value,) in collect_sorted_rows(df))
    )


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr("id AS time", "id % 7 - 2 AS amount")
    totals_df = ordering.with_running_totals(df, "time", {"total": "amount"})
    assert collect_sorted_rows(totals_df, "time", "total") == list(
        enumerate(accumulate(time % 7 - 2 for time in range(500)))
    )


def test_align_by_position_ignores_id_gaps_and_drops_unmatched_rows(spark):
    left_df = create_small_dataframe(
        spark, [(50, "b"), (-3, "a")], "row_id bigint, sample string"
    )
    right_df = create_small_dataframe(
        spark, [(9, 3), (1, 1), (2, 2)], "row_id bigint, score int"
    )
    assert collect_sorted_rows(
        ordering.align_by_position(left_df, right_df), "sample", "score"
    ) == [("a", 1), ("b", 2)]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3), min_size=1, max_size=12
    )
)
def test_values_at_ranks_matches_sorted_values(spark, values):
    df = create_small_dataframe(spark, zip(values), "value bigint")
    assert ordering.values_at_ranks(df, "value", range(len(values))) == sorted(values)


def test_values_at_ranks_handles_full_bigint_range(spark):
    values = [-(2**63), -1, 0, 2**63 - 1]
    assert (
        ordering.values_at_ranks(
            create_small_dataframe(spark, zip(values), "value bigint"),
            "value",
            range(4),
        )
        == values
    )


def test_values_at_ranks_rejects_out_of_range_rank(spark):
    with pytest.raises(IndexError):
        ordering.values_at_ranks(spark.range(3), "id", [3])
