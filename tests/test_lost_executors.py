"""Tests that partitioning-dependent results are deterministic when tasks are rerun after executor loss."""

import pytest

from convlift.plans import evaluation, history, preparation
from tests.support import assert_same_table


def simulate_executor_loss(spark):
    """Discard the executor's shuffle outputs and cached blocks to force recomputation."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        preparation.star_join,
        preparation.sort_rows,
        preparation.shuffle_rows,
        history.cumulative_counts,
        evaluation.roc_auc,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_data, as_if_large, job):
    result_df = job(spark, awkward_data)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df, expected)
