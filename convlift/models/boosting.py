"""Gradient-boosted trees on MLlib, configured by number of leaves, learning rate and boosting rounds."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit, posexplode_outer

from convlift.functions.labels import is_positive
from convlift.models.base import (
    ConversionModel,
    is_large,
    prepare_for_fitting,
    validate_features,
    drop_feature_metadata,
)
from convlift.models.packed_trees import PackedFit, PackedModel, score_packed
from convlift.operators.sampling import DEFAULT_SEED, ClassCounts, with_class_weights
from convlift.operators.vectors import feature_names, to_mllib_vectors
from convlift.runtime import checkpointed
from convlift.sources.store import stored

# Split gains below this threshold are floating-point noise.
ROUNDING_TOLERANCE = 1e-15
# Continued training checkpoints each row's margin at this interval to avoid re-evaluating all earlier trees.
ROUNDS_PER_CHECKPOINT = 64
# Key in the ``features`` metadata for the number of concurrent fits that will pack these rows.
PACKED_FITS_KEY = "packed_fits"

Ensemble = GBTRegressionModel | GBTClassificationModel


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    MLlib cannot cap the number of leaves, so ``leaves`` determines the depth unless ``max_depth`` is set. Deeper trees
    are regularized by ``min_gain``, the minimum reduction in loss gradient variance per row of the node being split.
    ``patience`` enables early stopping after that many rounds without improvement, making ``rounds`` an upper bound.
    ``balanced`` applies class weights so that positives and negatives contribute equally.
    """

    loss: Literal["squared", "logistic"] = "squared"
    leaves: int = 31
    max_depth: int | None = None
    rate: float = 0.1
    rounds: int = 100
    patience: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    min_gain: float = ROUNDING_TOLERANCE
    balanced: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.loss not in ("squared", "logistic"):
            raise ValueError(
                f"The loss must be 'squared' or 'logistic', not {self.loss!r}."
            )
        if self.rounds < 1 or self.leaves < 2 or not 0 < self.rate <= 1:
            raise ValueError(
                "Boosting needs at least one round, at least two leaves, and a rate in (0, 1]."
            )

    @property
    def depth(self) -> int:
        """The depth limit: ``max_depth`` if set, otherwise the depth of a balanced tree with ``leaves`` leaves."""
        return self.max_depth or math.ceil(math.log2(self.leaves))

    @property
    def step(self) -> float:
        """The weight of each tree. MLlib fits trees to twice the residual, so this is half the learning rate."""
        return self.rate / 2

    @property
    def row_form(self) -> tuple[str, bool, int]:
        """The settings that determine how rows are packed: targets, weights and random sampling."""
        return self.loss, self.balanced, self.seed

    def baseline(self, counts: ClassCounts) -> float:
        """Return the base score added to the tree outputs: the weighted mean label, or zero log odds."""
        if self.loss == "logistic":
            return 0.0
        return 0.5 if self.balanced else counts.positives / counts.rows

    def effective(self) -> BoostingSettings:
        """Return normalized settings, so that those producing the same estimator compare equal."""
        return replace(self, leaves=2**self.depth, max_depth=self.depth)

    def estimator(self) -> GBTRegressor | GBTClassifier:
        """Build the MLlib estimator for these settings."""
        gbt = {"squared": GBTRegressor, "logistic": GBTClassifier}[self.loss](
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            maxIter=self.rounds,
            stepSize=self.step,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            seed=self.seed,
        )
        return gbt.setWeightCol("weight") if self.balanced else gbt


# Presets for the training jobs: first for click features, then for sparse samples.
# Leaf counts of 16, 31 and 50 map to depths 4, 5 and 6.
TUNED = BoostingSettings(leaves=50, rounds=500, patience=10)
ROUTINE = BoostingSettings(leaves=50, rounds=63)
GRID_SEARCH = BoostingSettings(
    leaves=50, rounds=140, row_share=0.8, feature_share=0.8, min_gain=1e-4
)
EARLY_STOPPED = BoostingSettings(
    leaves=31, rounds=400, patience=5, row_share=0.8, feature_share=0.9
)
LOGISTIC = BoostingSettings(
    "logistic", leaves=16, rate=0.05, rounds=283, feature_share=0.8, balanced=True
)
QUICK_LOGISTIC = BoostingSettings(
    "logistic", leaves=16, rate=0.3, rounds=20, balanced=True
)
SPARSE = BoostingSettings(
    leaves=31, rate=0.05, rounds=165, patience=5, row_share=0.8, feature_share=0.9
)
SPARSE_CURVE = BoostingSettings(
    leaves=31, rate=0.05, rounds=2000, patience=5, row_share=0.8, feature_share=0.9
)
SPARSE_LOGISTIC = BoostingSettings(
    "logistic", leaves=64, rate=0.05, rounds=30, patience=5, balanced=True
)
LEAF_SEARCH = BoostingSettings(rate=0.05, rounds=10)


@dataclass(frozen=True)
class BoostedTrees(ConversionModel):
    """A gradient-boosted model that supports staged (per-round) predictions.

    MLlib gives the first tree full weight. With rare conversions, this drives scores to zero from the
    start, and log loss triggers early stopping after a few rounds. To avoid this, the first tree's weight
    ramps up as it would under shrinkage: after ``n`` rounds it is ``1 - (1 - rate) ** n``.

    A model trained on packed rows also stores its trees in ``packed``.
    """

    rate: float = 1.0
    packed: PackedModel | None = None

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return self.learner.getNumTrees

    def first_rounds(self, rounds: int) -> BoostedTrees:
        """Return the model truncated to its first ``rounds`` trees, without refitting."""
        trees = self.learner._java_obj.trees()[:rounds]
        later_weights = self.learner.treeWeights[1:rounds]
        weights = [1.0 - (1.0 - self.rate) ** rounds, *later_weights]
        return replace(
            self, learner=_build_ensemble(type(self.learner), trees, weights)
        )

    def score_in_bulk(self, vectors: DataFrame) -> DataFrame:
        """Like `score`, but skip MLlib vector conversion for a ``packed`` model. Results may differ by rounding."""
        if not self.packed:
            return self.score(vectors)
        validate_features(vectors, self.feature_names)
        model = replace(self.packed, trees=self.packed.trees[: self.rounds])
        return score_packed(vectors, [model]).withColumnRenamed("prob_0", "prob")

    def score_each_round(
        self, vectors: DataFrame, keep: Sequence[str], from_round: int = 1
    ) -> DataFrame:
        """Return the ``keep`` columns with ``round_no`` and the ``prob`` after each round, computed in one pass."""
        validate_features(vectors, self.feature_names)
        leaf_values = self._leaf_outputs()
        first_tree_discount = (1 - self.rate) ** np.arange(1, self.rounds + 1)

        @arrow_udf("array<double>")
        def compute_staged_margins(leaves: pa.Array) -> pa.Array:
            num_trees = len(leaf_values)
            leaf_indices = (
                leaves.flatten().to_numpy().astype(np.intp).reshape(-1, num_trees)
            )
            contributions = leaf_values[np.arange(num_trees), leaf_indices]
            sums = (
                contributions.cumsum(axis=1)
                - contributions[:, :1] * first_tree_discount
            )[:, from_round - 1 :]
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel()
            )

        leaves_df = self.learner.transform(
            drop_feature_metadata(vectors), {self.learner.leafCol: "leaves"}
        )
        staged_margins = compute_staged_margins(
            vector_to_array(col("leaves"), "float32")
        )
        staged_df = leaves_df.select(
            *keep, posexplode_outer(staged_margins).alias("tree", "output")
        )
        is_regression = isinstance(self.learner, GBTRegressionModel)
        prob = (
            self.baseline + col("output")
            if is_regression
            else 1 / (1 + exp(-2 * col("output")))
        )
        return staged_df.select(
            *keep, (col("tree") + from_round).alias("round_no"), prob.alias("prob")
        )

    def _leaf_outputs(self) -> np.ndarray:
        """Return weighted leaf values by tree and MLlib leaf index (left to right). The first tree has full weight."""
        tree_dumps = re.split(
            r"^  Tree \d+ .*$", self.learner.toDebugString, flags=re.MULTILINE
        )[1:]
        trees = [
            [float(value) for value in re.findall(r"Predict: (\S+)", dump)]
            for dump in tree_dumps
        ]
        outputs = np.zeros((len(trees), max(map(len, trees))))
        for row, leaves, weight in zip(
            outputs, trees, [1.0, *self.learner.treeWeights[1:]], strict=True
        ):
            row[: len(leaves)] = np.multiply(leaves, weight)
        return outputs


def prepare_for_boosting(vectors: DataFrame, concurrent_fits: int = 1) -> DataFrame:
    """Repartition the dataset for MLlib or, if it is too large, tag it for `PackedFit` without repartitioning."""
    if not is_large(vectors):
        return prepare_for_fitting(to_mllib_vectors(vectors), concurrent_fits)
    return vectors.withMetadata(
        "features",
        vectors.schema["features"].metadata | {PACKED_FITS_KEY: concurrent_fits},
    )


def packed_fits(vectors: DataFrame) -> int:
    """Return the number of concurrent packed fits set by `prepare_for_boosting`, or 0 if the data is for MLlib."""
    return vectors.schema["features"].metadata.get(PACKED_FITS_KEY, 0)


class Booster:
    """An incremental trainer that predicts ``label`` from ``features``. Both classes must be present.

    The initial rounds are trained as one MLlib ensemble, which bins the features only once. MLlib cannot resume
    training, so each later round fits a single tree to the pseudo-residuals of the existing trees. Datasets that
    `prepare_for_boosting` tagged as too large for MLlib are trained entirely by a `PackedFit`, whose tasks leave
    capacity for the other ``concurrent_fits``.
    """

    def __init__(
        self, vectors: DataFrame, settings: BoostingSettings, concurrent_fits: int = 1
    ):
        counts = _training_class_counts(vectors)
        train_df = drop_feature_metadata(vectors).select("label", "features")
        if settings.balanced:
            train_df = with_class_weights(train_df, counts)
        self._baseline = settings.baseline(counts)
        if settings.loss == "squared":
            self._kind, target = GBTRegressionModel, col("label") - self._baseline
        else:
            self._kind = GBTClassificationModel
            target = is_positive().cast("double")
        self._settings = settings
        self._feature_names = feature_names(vectors)
        self._trees: list[JavaObject] = []
        # ``margin`` is the summed output of the first ``_summed`` trees.
        self._rows = train_df.withColumns({"label": target, "margin": lit(0.0)})
        self._summed = 0
        num_fits = packed_fits(vectors)
        self._packed = (
            PackedFit(vectors, counts, [settings], max(num_fits, concurrent_fits))
            if num_fits
            else None
        )

    @property
    def packed(self) -> PackedModel | None:
        """The packed model being trained, or None when training with MLlib."""
        return self._packed and self._packed.models[0]

    def grow(self, rounds: int) -> None:
        """Fit additional trees until the ensemble has at least ``rounds`` trees."""
        if self._packed:
            self._packed.grow(rounds)
            return
        if not self._trees:
            self._trees += _grow_trees(
                self._rows, replace(self._settings, rounds=rounds)
            )
        while len(self._trees) < rounds:
            # Match how MLlib seeds each tree in an ensemble.
            settings = replace(
                self._settings,
                loss="squared",
                rounds=1,
                seed=self._settings.seed + len(self._trees),
            )
            self._trees += _grow_trees(
                self._with_margins().withColumn("label", self._descent()), settings
            )

    def up_to(self, rounds: int) -> BoostedTrees:
        """Return the model after ``rounds`` rounds, fitting only the missing trees."""
        self.grow(rounds)
        if self._packed:
            self._trees += self._packed.mllib_trees(len(self._trees), rounds)
        ensemble = _build_ensemble(self._kind, self._trees, self._weights())
        model = BoostedTrees(
            ensemble,
            self._feature_names,
            self._baseline,
            self._settings.rate,
            self.packed,
        )
        return model.first_rounds(rounds)

    def close(self) -> None:
        """Release the executor resources held for continued training."""
        if self._packed:
            self._packed.close()

    def _weights(self) -> list[float]:
        return [1.0] + [self._settings.step] * (len(self._trees) - 1)

    def _with_margins(self) -> DataFrame:
        """Return the training data with the summed output of all fitted trees as ``margin``."""
        new_trees = _build_ensemble(
            GBTRegressionModel,
            self._trees[self._summed :],
            self._weights()[self._summed :],
        )
        df = (
            new_trees.transform(self._rows)
            .withColumn("margin", expr("margin + prediction"))
            .drop("prediction")
        )
        if new_trees.getNumTrees < ROUNDS_PER_CHECKPOINT:
            return df
        self._rows, self._summed = checkpointed(df), len(self._trees)
        return self._rows

    def _descent(self) -> Column:
        """Return the negative gradient of the loss at each row's ``margin``."""
        if self._settings.loss == "squared":
            return 2 * (col("label") - col("margin"))
        sign = 2 * col("label") - 1
        return 4 * sign / (1 + exp(2 * sign * col("margin")))


def fit_trees(vectors: DataFrame, settings: BoostingSettings) -> BoostedTrees:
    """Fit ``settings.rounds`` boosted trees to predict ``label`` from ``features``. Both classes must be present."""
    with closing(Booster(vectors, settings)) as booster:
        return booster.up_to(settings.rounds)


def score_candidates(
    train_df: DataFrame, holdout_df: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[DataFrame]:
    """Fit candidates together on packed rows and return holdout scores. All must share ``row_form`` and ``rounds``."""
    validate_features(holdout_df, feature_names(train_df))
    with closing(
        PackedFit(
            train_df,
            _training_class_counts(train_df),
            candidates,
            packed_fits(train_df),
        )
    ) as trainer:
        trainer.grow(candidates[0].rounds)
    scores_df = stored(score_packed(holdout_df, trainer.models))
    keep = holdout_df.drop("features").columns
    return [
        scores_df.select(*keep, col(f"prob_{index}").alias("prob"))
        for index in range(len(candidates))
    ]


def _training_class_counts(vectors: DataFrame) -> ClassCounts:
    counts = ClassCounts.of(vectors)
    counts.require_both("The fitted rows")
    return counts


def _grow_trees(rows: DataFrame, settings: BoostingSettings) -> list[JavaObject]:
    model = settings.estimator().fit(rows)
    return list(model._java_obj.trees())


def _build_ensemble(
    kind: type[Ensemble], trees: Sequence[JavaObject], weights: Sequence[float]
) -> Ensemble:
    """Build an MLlib model from existing trees. Only the JVM class exposes a constructor for this."""
    jvm = SparkSession.active()._jvm
    mllib = jvm.org.apache.spark.ml
    package = mllib.regression if kind is GBTRegressionModel else mllib.classification
    java_trees = kind._new_java_array(
        trees, mllib.regression.DecisionTreeRegressionModel
    )
    java_weights = kind._new_java_array(weights, jvm.double)
    return kind(
        getattr(package, kind.__name__)(
            kind._randomUID(), java_trees, java_weights, trees[0].numFeatures()
        )
    )
