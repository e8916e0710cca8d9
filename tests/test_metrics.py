import numpy as np
import pytest

from convlift.operators import metrics
from convlift.plans.evaluation import roc_auc_approx
from convlift.plans.evaluation_sql import EXACT_DAILY_AUC
from convlift.runtime import create_small_dataframe
from tests.support import (
    compute_pairwise_auc,
    collect_sorted_rows,
    run_sql,
    get_test_data_dir,
)

PREDICTION_SCHEMA = "label int, prob double"
EXAMPLE_PREDICTIONS = [
    (1, 0.9),
    (0, 0.2),
    (1, 0.6),
    (0, 0.6),
    (0, 0.0),
    (None, 0.5),
    (1, float("nan")),
    (2, 0.5),
]

SCORE_TRANSFORMS = {
    "smooth": lambda scores: scores,
    "tied": np.round,
    "half zero": lambda scores: np.maximum(scores, 0),
    "narrow": lambda scores: 0.5 + scores * 1e-12,
    "vast": lambda scores: np.exp(100 * scores),
}


def test_summarize_scores_returns_expected_metrics(spark):
    metric_names = dict.fromkeys(
        (*metrics.STANDARD_REPORT, *metrics.THRESHOLD_REPORT, *metrics.ERROR_REPORT)
    )
    report = metrics.summarize_scores(
        create_small_dataframe(spark, EXAMPLE_PREDICTIONS, PREDICTION_SCHEMA),
        [],
        metric_names,
    ).first()
    assert report.asDict() == {
        "row_count": 5,
        "skipped_rows": 3,
        "positives": 2,
        "nonzero_scores": 4,
        "at_or_above": 3,
        "below": 2,
        "positives_at_or_above": 2,
        "positives_below": 0,
        "log_loss": pytest.approx(0.351124, abs=1e-6),
        "mse": pytest.approx(0.114),
        "mae": pytest.approx(0.26),
        "accuracy": 0.8,
    }


def test_log_loss_is_finite_for_all_zero_scores(spark):
    predictions_df = spark.range(338_489).selectExpr(
        "int(id < 8400) AS label", "0d AS prob"
    )
    assert metrics.summarize_scores(predictions_df, [], ["log_loss"]).first()[
        0
    ] == pytest.approx(0.857120, abs=1e-6)


def test_auc_counts_tied_pairs_as_half(spark):
    assert metrics.ranking_metrics(
        create_small_dataframe(spark, EXAMPLE_PREDICTIONS, PREDICTION_SCHEMA), []
    ).first().auc == pytest.approx(11 / 12)


@pytest.mark.parametrize("shape", SCORE_TRANSFORMS)
def test_auc_matches_pairwise_reference(spark, as_if_large, shape):
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.1).astype(int)
    scores = SCORE_TRANSFORMS[shape](rng.normal(labels, 1))
    predictions_df = create_small_dataframe(
        spark, zip(labels.tolist(), scores.tolist()), PREDICTION_SCHEMA
    )
    expected = compute_pairwise_auc(labels, scores)
    assert metrics.ranking_metrics(predictions_df, []).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert metrics.approximate_auc(predictions_df, []).first().auc == pytest.approx(
        expected, abs=0.004
    )


def test_approximate_daily_auc_has_exact_counts_and_bounded_error(spark, awkward_data):
    for data_dir in (get_test_data_dir("sf0.01"), awkward_data):
        exact_rows = collect_sorted_rows(
            spark.createDataFrame(run_sql(data_dir, EXACT_DAILY_AUC))
        )
        expected = [(*row[:4], pytest.approx(row[4], abs=0.004)) for row in exact_rows]
        assert collect_sorted_rows(roc_auc_approx(spark, data_dir)) == expected
