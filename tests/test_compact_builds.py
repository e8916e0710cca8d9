"""Tests comparing the compact training set used for boosting with the wide table (one column per feature)."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from convlift.models import base, boosting
from convlift.operators.vectors import to_dense_vectors, pack_flag_columns
from convlift.plans.build import TRAINING_KEYS, FeatureBuild
from convlift.runtime import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows

SINGLE_SPLIT_SETTINGS = replace(boosting.QUICK_LOGISTIC, rounds=1, leaves=2)


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(base, "MAX_CACHED_VALUES", 0)


@pytest.fixture
def shuffle_bytes_left(spark):
    """Return a function that waits briefly for Spark cleanup, then sums the test's remaining shuffle file sizes."""
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_remaining_bytes():
        time.sleep(2)
        return sum(file.stat().st_size for file in list_shuffle_files() - files_before)

    files_before = list_shuffle_files()
    return get_remaining_bytes


def assert_stored_compactly(store):
    (version,) = store.children("stages/compact_training_set")
    assert len(store.read_table(f"stages/compact_training_set/{version}").columns) == 14
    assert not store.exists("stages/training_set")


def collect_training_vectors(build):
    return collect_sorted_rows(
        to_dense_vectors(build.load_training_set(), build.layout.names, TRAINING_KEYS)
    )


def test_compact_build_matches_wide_vectors_and_reuses_stored_wide_table(
    spark, awkward_data, store
):
    compact_build, wide_build = (
        FeatureBuild(spark, awkward_data, store.root, compact=is_compact)
        for is_compact in (True, False)
    )
    vectors = collect_training_vectors(compact_build)
    assert_stored_compactly(store)
    assert vectors == collect_training_vectors(wide_build)
    assert compact_build.load_training_set().columns == [
        *TRAINING_KEYS,
        *wide_build.layout.names,
    ]


def test_packing_flag_columns_preserves_model_scores(spark, every_table_is_large):
    rng = np.random.default_rng(0)
    names = [f"f{index}" for index in range(72)]
    matrix = (rng.random((2000, 72)) < np.tile([0.3, 0.015], 36)) * np.append(
        np.ones(70), [-2.5, 3.5]
    )
    labels = (
        rng.random(2000)
        < matrix[:, [0, 63, 64, 69, 71]].sum(axis=1) / 2 - matrix[:, 70] / 9
    ).tolist()
    rows = [(row_id, int(labels[row_id]), *row) for row_id, row in enumerate(matrix)]
    wide_df = create_small_dataframe(
        spark,
        rows,
        "row_id bigint, label int" + "".join(f", {name} double" for name in names),
    )

    def fit_and_score(df):
        vectors_df = to_dense_vectors(df, names, ["row_id", "label"], plain=True)
        model = boosting.fit_trees(
            boosting.prepare_for_boosting(vectors_df),
            replace(boosting.ROUTINE, rounds=1),
        )
        return collect_sorted_rows(model.score(vectors_df))

    packed_df = pack_flag_columns(wide_df, [names[:70]])
    assert len(packed_df.columns) == 6 and fit_and_score(packed_df) == fit_and_score(
        wide_df
    )


def test_history_rates_are_not_stored_or_shuffled_before_final_table(
    spark, planted_data, as_if_large
):
    build = FeatureBuild(
        spark,
        planted_data,
        ratios=(),
        histories=["position"],
        history_widths=[1440],
        compact=True,
    )
    rows = collect_sorted_rows(
        build.load_training_set(),
        *(f"position_{metric}_1440" for metric in ("clicks", "conversions", "rate")),
    )
    assert all(
        rate == (conversions / clicks if clicks else 0)
        for clicks, conversions, rate in rows
    )
    assert any(rate for *_, rate in rows)
    assert (
        "position_rate_1440"
        not in build.load(build.history("position", "train")).columns
    )
    assert (
        "position_rate_1440"
        not in get_physical_plan(build.training_plan()).partition("Sort ")[2]
    )


def test_build_cleans_up_shuffle_files(
    spark, planted_data, as_if_large, shuffle_bytes_left
):
    FeatureBuild(spark, planted_data, compact=True).model_inputs()
    assert shuffle_bytes_left() == 0
