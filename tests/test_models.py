from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, desc, spark_partition_id

from convlift.models import base, boosting
from convlift.models.base import ConversionModel, prepare_for_fitting
from convlift.models.boosting import Booster, BoostingSettings, fit_trees
from convlift.operators.vectors import to_dense_vectors, attach_feature_names
from convlift.runtime import create_small_dataframe
from tests.support import compute_pairwise_auc, collect_sorted_rows

FEATURE_NAMES = ["constant", "noise", "strong", "weak"]
FAST_BOOSTING_SETTINGS = BoostingSettings(leaves=4, rounds=4)


@pytest.fixture(scope="module")
def unprepared(spark):
    rng = np.random.default_rng(0)
    noise, strong, weak = rng.random((3, 4000))
    labels = (rng.random(4000) < 0.6 * strong**2 + 0.3 * weak).astype(int)
    rows = zip(range(4000), labels.tolist(), [1.0] * 4000, noise, strong, weak)
    df = create_small_dataframe(
        spark,
        rows,
        "row_id bigint, label int, "
        + ", ".join(f"{name} double" for name in FEATURE_NAMES),
    )
    return to_dense_vectors(df, FEATURE_NAMES, ["row_id", "label"])


@pytest.fixture(scope="module")
def vectors(unprepared):
    return prepare_for_fitting(unprepared)


def collect_scores(model, vectors):
    return np.array(
        [
            prob
            for _, prob in collect_sorted_rows(model.score(vectors), "row_id", "prob")
        ]
    )


def collect_labels(vectors):
    return np.array(
        [label for _, label in collect_sorted_rows(vectors, "row_id", "label")]
    )


def compute_without_cache(settings, fold, compute):
    return compute()


def assert_steps_match_mean_residuals(steps, residuals, rate):
    for step in np.unique(steps.round(12)):
        assert step == pytest.approx(
            rate * residuals[np.isclose(steps, step, atol=1e-11)].mean()
        )


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_staged_and_truncated_scores_match_fit_with_fewer_rounds(vectors, loss):
    settings = replace(
        FAST_BOOSTING_SETTINGS, loss=loss, row_share=0.8, feature_share=0.75
    )
    full_model = fit_trees(vectors, settings)
    expected_scores = collect_scores(
        fit_trees(vectors, replace(settings, rounds=2)), vectors
    )
    staged_rows = collect_sorted_rows(
        full_model.score_each_round(vectors, ["row_id"]).filter("round_no = 2"),
        "row_id",
        "prob",
    )
    np.testing.assert_allclose(
        [prob for _, prob in staged_rows], expected_scores, atol=1e-12
    )
    np.testing.assert_allclose(
        collect_scores(full_model.first_rounds(2), vectors), expected_scores, atol=1e-12
    )


@pytest.mark.parametrize(("loss", "balanced"), [("squared", False), ("logistic", True)])
def test_resumed_fit_matches_single_fit_after_save_and_load(
    vectors, store, monkeypatch, loss, balanced
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    settings = replace(
        FAST_BOOSTING_SETTINGS,
        loss=loss,
        balanced=balanced,
        rounds=5,
        row_share=0.8,
        feature_share=0.75,
    )
    booster = Booster(vectors, settings)
    assert booster.up_to(2).rounds == 2
    booster.up_to(5).save(store, "continued")
    resumed_scores = collect_scores(ConversionModel.load(store, "continued"), vectors)
    np.testing.assert_allclose(
        resumed_scores,
        collect_scores(fit_trees(vectors, settings), vectors),
        atol=1e-12,
    )


def test_fit_depends_on_seed_not_row_order_or_partitioning(unprepared, vectors):
    settings = replace(FAST_BOOSTING_SETTINGS, row_share=0.5)
    baseline_scores = collect_scores(fit_trees(vectors, settings), vectors)
    repartitioned_df = prepare_for_fitting(
        unprepared.orderBy(desc("row_id")).repartition(5)
    )
    np.testing.assert_array_equal(
        collect_scores(fit_trees(repartitioned_df, settings), vectors), baseline_scores
    )
    assert not np.array_equal(
        collect_scores(fit_trees(vectors, replace(settings, seed=1)), vectors),
        baseline_scores,
    )


def test_first_round_adds_scaled_mean_residual_to_mean_label(vectors):
    model = fit_trees(vectors, replace(FAST_BOOSTING_SETTINGS, rounds=1, rate=0.3))
    labels = collect_labels(vectors)
    assert_steps_match_mean_residuals(
        collect_scores(model, vectors) - labels.mean(), labels - labels.mean(), rate=0.3
    )


def test_later_trees_use_same_learning_rate(vectors):
    unit_rate_model = replace(
        fit_trees(vectors, replace(FAST_BOOSTING_SETTINGS, rounds=2, rate=0.3)),
        rate=1.0,
    )
    round1_scores, round2_scores = (
        collect_scores(unit_rate_model.first_rounds(rounds), vectors)
        for rounds in (1, 2)
    )
    assert_steps_match_mean_residuals(
        round2_scores - round1_scores, collect_labels(vectors) - round1_scores, rate=0.3
    )


def test_multi_partition_fit_is_independent_of_core_count(
    unprepared, vectors, monkeypatch
):
    monkeypatch.setattr(base, "MIN_VALUES_PER_TASK", 3000)
    results = []
    for num_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        prepared_df = prepare_for_fitting(unprepared)
        assert prepared_df.select(spark_partition_id()).distinct().count() == 6
        results.append(
            collect_scores(
                fit_trees(prepared_df, replace(FAST_BOOSTING_SETTINGS, row_share=0.5)),
                vectors,
            )
        )
    np.testing.assert_allclose(*results, atol=1e-12)


def test_mean_leaf_count_is_close_to_configured_value(vectors):
    model = fit_trees(vectors, BoostingSettings(leaves=50, rounds=5, min_leaf_rows=1))
    assert (
        35 <= np.mean([(tree.numNodes + 1) / 2 for tree in model.learner.trees]) <= 65
    )


def test_grid_search_depths_share_other_params_and_detect_rare_segment(spark):
    df = spark.range(5000).selectExpr(
        "id AS row_id", "int(id % 125 = 0) AS label", "double(id % 125 = 0) AS rare"
    )
    train_df = prepare_for_fitting(to_dense_vectors(df, ["rare"], ["row_id", "label"]))
    param_maps = []
    for depth in (5, 7, 9, 11, 13):
        settings = replace(boosting.GRID_SEARCH, max_depth=depth, rounds=1)
        assert (
            compute_pairwise_auc(
                collect_labels(train_df),
                collect_scores(fit_trees(train_df, settings), train_df),
            )
            == 1
        )
        param_maps.append(
            {
                param.name: value
                for param, value in settings.estimator().extractParamMap().items()
            }
        )
        assert (
            param_maps[-1].pop("maxDepth") == depth and param_maps[-1] == param_maps[0]
        )


def test_balanced_weights_equalize_class_priors(vectors):
    imbalanced_df = vectors.filter("label = 0 OR row_id % 8 = 0")
    unweighted_model, balanced_model = (
        fit_trees(imbalanced_df, replace(FAST_BOOSTING_SETTINGS, balanced=flag))
        for flag in (False, True)
    )
    labels = collect_labels(imbalanced_df)
    balanced_scores = collect_scores(balanced_model, imbalanced_df)
    assert collect_scores(unweighted_model, imbalanced_df).mean() == pytest.approx(
        labels.mean()
    )
    assert (
        balanced_scores[labels == 0].mean() + balanced_scores[labels == 1].mean()
    ) / 2 == pytest.approx(0.5)


def test_saved_model_replaces_previous_version_and_rejects_mismatched_features(
    vectors, store
):
    fit_trees(vectors, FAST_BOOSTING_SETTINGS).save(store, "model")
    new_model = fit_trees(
        vectors, replace(FAST_BOOSTING_SETTINGS, loss="logistic")
    ).first_rounds(3)
    new_model.save(store, "model")
    loaded_model = ConversionModel.load(store, "model")
    np.testing.assert_array_equal(
        collect_scores(loaded_model, vectors), collect_scores(new_model, vectors)
    )
    with pytest.raises(ValueError, match="feature 0 is weak, not constant"):
        loaded_model.score(
            vectors.select(attach_feature_names(col("features"), FEATURE_NAMES[::-1]))
        )


def test_load_returns_previous_model_after_interrupted_save(
    vectors, store, monkeypatch
):
    def fail_mark_finished(name):
        raise OSError("stopped before the version was published")

    previous_model = fit_trees(vectors, FAST_BOOSTING_SETTINGS)
    previous_model.save(store, "model")
    monkeypatch.setattr(store, "mark_finished", fail_mark_finished)
    for name in ("model", "other"):
        with pytest.raises(OSError, match="stopped before"):
            previous_model.first_rounds(1).save(store, name)
    np.testing.assert_array_equal(
        collect_scores(ConversionModel.load(store, "model"), vectors),
        collect_scores(previous_model, vectors),
    )
    with pytest.raises(FileNotFoundError, match="no saved model"):
        ConversionModel.load(store, "other")
