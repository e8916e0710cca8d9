from collections import Counter

import numpy as np
import pytest

from convlift.operators import sampling
from convlift.plans.preparation import shuffle_rows
from convlift.sources.tables import read_table
from tests.support import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


def make_noncontiguous_ids(spark, count):
    return spark.range(count).selectExpr("id * id - 40 AS row_id").repartition(3)


def make_labelled_rows(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "id AS row_id", f"double(id < {positives}) AS label"
    )


@pytest.mark.parametrize(
    ("count", "keep", "expected"),
    [
        (100, (0.85, 0.85), "a" * 72 + "b" * 13 + "c" * 15),
        (10, (0.8,), "a" * 8 + "b" * 2),
        (10, (1 - 0.9,), "b" * 10),
        (4, (1.0, 0.5), "aabb"),
        (1, (0.85, 0.85), "c"),
        (0, (0.5,), ""),
    ],
)
def test_ordered_split_boundaries_use_double_precision(spark, count, keep, expected):
    split_df = sampling.with_ordered_split(
        make_noncontiguous_ids(spark, count), "abc"[: len(keep) + 1], keep
    )
    assert "".join(name for _, name in collect_sorted_rows(split_df)) == expected


def test_ordered_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        sampling.with_ordered_split(make_labelled_rows(spark, 90, 10), "ab", [0.5])
    )


def test_rejects_split_fraction_above_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.compute_split_boundaries(10, [85])


@pytest.mark.parametrize(("count", "expected"), [(12, "000111223344"), (3, "012")])
def test_remainder_rows_are_assigned_to_first_folds(spark, count, expected):
    assert (
        "".join(
            str(fold)
            for _, fold in collect_sorted_rows(
                sampling.with_consecutive_folds(make_noncontiguous_ids(spark, count))
            )
        )
        == expected
    )


def test_random_fold_sizes_are_approximately_equal(spark):
    fold_sizes = collect_sorted_rows(
        sampling.with_random_folds(make_noncontiguous_ids(spark, 10_000))
        .groupBy("fold")
        .count()
    )
    assert fold_sizes == [(fold, pytest.approx(2000, abs=150)) for fold in range(5)]


def test_shuffle_order_depends_on_seed_not_partitioning(spark, as_if_large):
    df = make_noncontiguous_ids(spark, 2500)
    baseline_order, repartitioned_order, reseeded_order = (
        [
            position
            for _, position in collect_sorted_rows(
                sampling.shuffled(input_df, ["row_id"], seed)
            )
        ]
        for input_df, seed in ((df, 1), (df.repartition(7), 1), (df, 2))
    )
    assert sorted(baseline_order) == list(range(2500))
    assert baseline_order == repartitioned_order != reseeded_order
    assert abs(np.corrcoef(baseline_order, range(2500))[0, 1]) < 5 / 2500**0.5


def test_shuffle_rows_preserves_click_records(spark, awkward_data):
    shuffled_df = shuffle_rows(spark, awkward_data).drop("shuffle_position")
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        read_table(spark, awkward_data, "train_clicks")
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "times"),
    [(7, 2, 4), (2, 7, 1), (5, 0, 1), (2048, 1, 2049)],
)
def test_oversampling_factor_is_class_ratio_plus_one(
    spark, negatives, positives, times
):
    oversampled_rows = collect_sorted_rows(
        sampling.oversample_positives(make_labelled_rows(spark, negatives, positives)),
        "row_id",
        "copy_no",
    )
    expected_counts = [times] * positives + [1] * negatives
    assert oversampled_rows == [
        (row_id, copy_no)
        for row_id, count in enumerate(expected_counts)
        for copy_no in range(count)
    ]


def test_oversampling_single_positive_avoids_partition_skew(spark, as_if_large):
    assert (
        get_max_partition_fraction(
            sampling.oversample_positives(make_labelled_rows(spark, 200_000, 1))
        )
        < 0.2
    )


def test_class_weights_have_equal_sums(spark):
    weight_sums = Counter()
    for label, weight in collect_sorted_rows(
        sampling.with_class_weights(make_labelled_rows(spark, 7, 2)), "label", "weight"
    ):
        weight_sums[label] += weight
    assert weight_sums == {0: 7, 1: 7}
