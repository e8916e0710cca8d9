import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from convlift.functions.encoders import (
    BinaryEncoder,
    OneHotEncoder,
    PassthroughEncoder,
    split_category_levels,
    feature_array,
    padded_names,
    square_grid,
)
from convlift.operators import layouts
from convlift.operators.vectors import (
    to_dense_vectors,
    feature_names,
    to_sparse_vectors,
)
from convlift.runtime import create_small_dataframe


def encode(spark, encoder, values, dtype="bigint"):
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(values), f"x {dtype}")
        .select(encoder.array())
        .collect()
    ]


def test_binary_encoder_emits_least_significant_bit_first(spark):
    assert encode(spark, BinaryEncoder("x", 3401), [3401]) == [
        [1, 0, 0, 1, 0, 0, 1, 0, 1, 0, 1, 1]
    ]


def test_binary_encoder_wraps_out_of_range_values_and_encodes_null_as_zero(spark):
    encoder = BinaryEncoder("x", 7)
    values = [7, 9, -2, None]
    assert encode(spark, encoder, values) == [
        [1, 1, 1],
        [1, 0, 0],
        [0, 1, 1],
        [0, 0, 0],
    ]
    overflow_df = create_small_dataframe(spark, zip(values), "x bigint").select(
        encoder.loses_bits()
    )
    assert [row[0] for row in overflow_df.collect()] == [False, True, True, False]


def test_binary_encoder_needs_extra_bit_for_power_of_two():
    assert [len(BinaryEncoder("x", maximum).features()) for maximum in (7, 8)] == [3, 4]


def test_one_hot_returns_zeros_for_unknown_and_null_codes(spark):
    assert encode(spark, OneHotEncoder("x", [-1, 2]), [-1, 2, 3, None]) == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_passthrough_encoder_fills_null_and_nan_with_zero(spark):
    assert encode(
        spark, PassthroughEncoder("x"), [2.5, None, float("nan")], "double"
    ) == [[2.5], [0], [0]]


def test_category_levels_truncate_toward_zero(spark):
    codes_df = create_small_dataframe(
        spark, zip([0, 2, 199, 503, -103]), "appCategory int"
    )
    levels = codes_df.select(*split_category_levels().values()).collect()
    assert levels == [(0, 0), (0, 2), (1, 99), (5, 3), (-1, -3)]


def test_padding_is_appended_and_never_truncates(spark):
    df = create_small_dataframe(
        spark, [(1.0, 2.0, 3.0)], "a double, b double, c double"
    )
    arrays = df.select(
        feature_array("abc", 5), feature_array("abc", 2), square_grid("abc", 2)
    ).first()
    assert arrays == ([1, 2, 3, 0, 0], [1, 2, 3], [[1, 2], [3, 0]])
    assert padded_names(["z"], 3) == ["z", "full256_1", "full256_2"]
    with pytest.raises(ValueError, match="do not fit"):
        square_grid("abcde", 2)


def test_standard_layout_is_sorted_by_code_point():
    names = layouts.standard_layout().names
    assert len(names) == 156
    assert names[:5] == ["adID_0", "adID_1", "adID_10", "adID_11", "adID_2"]
    assert (names[19], names[104], names[-1]) == (
        "age",
        "installed",
        "telecomsOperator_3",
    )


def test_alternative_layouts_have_expected_feature_counts():
    assert [
        len(layout.names)
        for layout in (layouts.STATIC, layouts.ONE_HOT_AGE, layouts.ID_BITS)
    ] == [133, 205, 169]
    assert layouts.ONE_HOT_AGE.names[-2:] == ["telecomsOperator_3", "installed"]


def test_strict_one_hot_raises_only_for_out_of_range_values(spark):
    ages_df = create_small_dataframe(spark, zip([2, None, 4]), "age int")
    encoded_df = layouts.with_fixed_one_hot(
        ages_df.filter("age IS DISTINCT FROM 4"), "age", 3, strict=True
    )
    assert encoded_df.collect() == [
        (2, "ok", [0, 0, 1, 0]),
        (None, "missing", [0, 0, 0, 0]),
    ]
    with pytest.raises(PySparkException, match="age 4 is outside 0..3"):
        layouts.with_fixed_one_hot(ages_df, "age", 3, strict=True).collect()


def test_collect_distinct_codes_handles_high_cardinality(spark):
    assert layouts.collect_distinct_codes(spark.range(10_001), ["id"]) == {
        "id": list(range(10_001))
    }


def test_vector_feature_names_round_trip_through_storage(spark, store):
    df = create_small_dataframe(
        spark, [(1, 2.0, 0.0)], "row_id bigint, b double, a double"
    )
    stored_df = store.write_table(
        "vectors", to_dense_vectors(df, ["a", "b"], ["row_id"])
    )
    assert feature_names(store.read_table("vectors")) == ["a", "b"]
    assert list(stored_df.first().features) == [0, 2]


def test_sparse_vectors_preserve_double_precision(spark):
    entries = [([0, 3], [0.1 + 0.2, -5e-324]), ([], [])]
    parsed_df = create_small_dataframe(
        spark, entries, "indexes array<int>, values array<double>"
    )
    vectors = to_sparse_vectors(parsed_df, "abcd", []).select(col("features")).collect()
    assert [list(row.features.toArray()) for row in vectors] == [
        [0.1 + 0.2, 0, 0, -5e-324],
        [0, 0, 0, 0],
    ]
