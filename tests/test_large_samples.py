"""Tests for the steps from sample parsing to scoring, whose cost scales with input file size."""

from dataclasses import replace

import pytest
from convlift.plans import learning_data
from convlift.runtime import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows


def test_unused_features_are_dropped_in_single_arrow_udf_pass(spark):
    rows = [
        (1, [0, 2, 5, 9], [1.0, 2.0, 0.0, 4.0]),
        (2, [], []),
        (3, [3], [5.0]),
        (4, [5], [6.0]),
    ]
    parsed_df = create_small_dataframe(
        spark, rows, "row_id int, indexes array<int>, values array<double>"
    ).repartition(1)
    vectors_df = learning_data.build_sample_vectors(
        parsed_df, {0: "a", 5: "b"}, ["row_id"]
    )
    expected = [(1, [0, 1], [1.0, 0.0]), (2, [], []), (3, [], []), (4, [1], [6.0])]
    assert (
        collect_sorted_rows(vectors_df, "row_id", "features.indices", "features.values")
        == expected
    )
    assert get_physical_plan(vectors_df).count(
        "ArrowEvalPython"
    ) == 1 and "lambdafunction" not in get_physical_plan(vectors_df)
