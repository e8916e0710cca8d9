"""A small multilayer perceptron built on MLlib.

MLlib caches every training row as doubles. For tables too large for that, tasks aggregate the loss and gradient over
`compact_rows` instead, and MLlib is used only to initialise the weights and store the trained ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlift.models.base import ConversionModel, drop_feature_metadata
from convlift.models.compact import compact_rows, to_matrix
from convlift.operators.sampling import DEFAULT_SEED, ClassCounts
from convlift.operators.vectors import feature_names

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN_UNITS = (64, 8)
# The network has no dropout or weight decay, so it relies on a low iteration limit to prevent overfitting.
ITERATIONS = 20
# The L-BFGS history size, and the maximum number of line search trials per iteration.
LBFGS_HISTORY_SIZE = TRIED_LENGTHS = 10


def fit_perceptron(
    vectors: DataFrame,
    hidden: Sequence[int] = HIDDEN_UNITS,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> ConversionModel:
    """Fit a sigmoid network with L-BFGS. Inputs are standardised so that features like age do not saturate units."""
    ClassCounts.of(vectors).require_both("The fitted rows")
    names = feature_names(vectors)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[len(names), *hidden, 2],
        maxIter=iterations,
        seed=seed,
    )
    train_df = drop_feature_metadata(vectors)
    compact_df = compact_rows(vectors)
    if compact_df is None:
        return ConversionModel(Pipeline(stages=[scaler, network]).fit(train_df), names)

    scaler_model = scaler.fit(train_df)
    layers = network.getLayers()
    stddevs = scaler_model.std.toArray()
    means = scaler_model.mean.toArray()
    scales = np.divide(1, stddevs, out=np.zeros(len(names)), where=stddevs > 0)
    # With maxIter=0, fitting on any row returns the initial weights unchanged.
    estimator = network.setMaxIter(0)
    single_row_df = scaler_model.transform(train_df.limit(1))
    w0 = estimator.fit(single_row_df).weights.toArray()
    weights = _minimize_lbfgs(
        lambda w: _mean_loss_and_gradient(compact_df, layers, w, means, scales),
        w0,
        iterations,
    )
    model = estimator.setInitialWeights(Vectors.dense(weights)).fit(single_row_df)
    return ConversionModel(PipelineModel([scaler_model, model]), names)


def loss_and_gradient(
    weights: np.ndarray, layers: Sequence[int], inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return one array holding a batch's total log loss followed by its gradient, in MLlib's weight order."""
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("The network needs labels of 0 and 1.")
    forward_cache = []
    for fan_in, fan_out in pairwise(layers):
        kernel, bias, weights = np.split(
            weights, [fan_in * fan_out, (fan_in + 1) * fan_out]
        )
        forward_cache.append((inputs, kernel := kernel.reshape(fan_in, fan_out)))
        logits = inputs @ kernel + bias
        inputs = 0.5 + 0.5 * np.tanh(logits / 2)
    log_odds = (logits[:, 1] - logits[:, 0]).astype(float)
    error = np.outer(0.5 + 0.5 * np.tanh(log_odds / 2) - labels, [-1, 1]).astype(
        logits.dtype
    )
    grads = []
    for depth, (inputs, kernel) in reversed(list(enumerate(forward_cache))):
        grads += [error.sum(axis=0), (inputs.T @ error).ravel()]
        if depth:
            error = (error @ kernel.T) * inputs * (1 - inputs)
    return np.concatenate(
        [[np.sum(np.logaddexp(0, log_odds) - labels * log_odds)], *grads[::-1]]
    )


def _mean_loss_and_gradient(
    df: DataFrame,
    layers: Sequence[int],
    weights: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the mean log loss and its gradient over all rows in one Spark job."""
    weights, means, scales = (
        values.astype(np.float32) for values in (weights, means, scales)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, num_rows = np.zeros(len(weights) + 1), 0
        for batch in batches:
            inputs = (to_matrix(batch["features"], len(means)) - means) * scales
            total += loss_and_gradient(
                weights, layers, inputs, batch["label"].to_numpy()
            )
            num_rows += len(batch)
        yield pa.record_batch(
            {
                "place": np.arange(len(total)),
                "total": total,
                "seen": np.full(len(total), num_rows),
            }
        )

    grouped = df.mapInArrow(
        sum_partition, "place long, total double, seen long"
    ).groupBy("place")
    mean = (
        grouped.agg((F.sum("total") / F.sum("seen")).alias("mean"))
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )
    return mean[0], mean[1:]


def _minimize_lbfgs(objective: Callable, x: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise ``objective``, which returns (loss, gradient), using L-BFGS with a Wolfe line search."""
    (loss, grad), history = objective(x), []
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.insert(0, step @ direction / (step @ grad_diff))
            direction = direction - alphas[0] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / np.linalg.norm(grad)
        for (step, grad_diff), alpha in zip(history, alphas):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step_size = 1.0
        low = 0.0
        high = np.inf
        directional_derivative = grad @ direction
        for _ in range(TRIED_LENGTHS):
            new_loss, new_grad = objective(x + step_size * direction)
            if not new_loss <= loss + 1e-4 * step_size * directional_derivative:
                high = step_size
            elif new_grad @ direction <= 0.9 * directional_derivative:
                low = step_size
            else:
                break
            step_size = min(2 * step_size, (low + high) / 2)
        else:
            return x + low * direction
        history = [*history, (step_size * direction, new_grad - grad)][
            -LBFGS_HISTORY_SIZE:
        ]
        x = x + step_size * direction
        loss = new_loss
        grad = new_grad
    return x
