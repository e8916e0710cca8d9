"""Shared model utilities: training data preparation, feature validation, scoring and persistence."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import Self

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from convlift.functions.scores import positive_class
from convlift.operators.vectors import feature_names, to_mllib_vectors
from convlift.runtime import checkpointed
from convlift.sources.store import Store

# Bounds on the number of feature values per task. Below the minimum, task startup overhead dominates.
MIN_VALUES_PER_TASK = 1_000_000
MAX_VALUES_PER_TASK = 32_000_000
# Within those bounds, concurrent fits share this many tasks.
SHARED_TASKS = 8
# MLlib estimators cache four to eight bytes per feature value, so larger datasets are not passed to them.
MAX_CACHED_VALUES = 100_000_000

MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (GBTRegressionModel, GBTClassificationModel, PipelineModel)
}


def is_large(vectors: DataFrame) -> bool:
    """Return whether the dataset is too large to cache as full vectors during training."""
    return vectors.count() * len(feature_names(vectors)) > MAX_CACHED_VALUES


def prepare_for_fitting(vectors: DataFrame, concurrent_fits: int = 1) -> DataFrame:
    """Repartition and checkpoint training data for an iterative estimator.

    Rows are partitioned and sorted by hashes of ``row_id``, so each partition holds an even, shuffled sample of
    every split and fold. MLlib samples per partition, so the partition count is derived from the data alone. A seed
    then produces the same model regardless of the input layout or the number of cores.
    """
    return repartition_by_row_hash(
        vectors, num_training_partitions(vectors, concurrent_fits)
    )


def num_training_partitions(vectors: DataFrame, concurrent_fits: int = 1) -> int:
    """Return the number of partitions that `prepare_for_fitting` uses for the dataset."""
    num_values = vectors.count() * len(feature_names(vectors))
    tasks_per_fit = math.ceil(SHARED_TASKS / concurrent_fits)
    return max(
        math.ceil(num_values / MAX_VALUES_PER_TASK),
        min(tasks_per_fit, math.ceil(num_values / MIN_VALUES_PER_TASK)),
        1,
    )


def repartition_by_row_hash(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort rows by hashes of ``row_id``, then checkpoint the result."""
    return checkpointed(
        rows.repartition(num_partitions, "row_id").sortWithinPartitions(
            xxhash64("row_id"), "row_id"
        )
    )


def validate_features(vectors: DataFrame, expected_names: Sequence[str]) -> None:
    """Raise ValueError unless the feature names match ``expected_names`` exactly, including order."""
    for index, (actual, expected) in enumerate(
        zip_longest(feature_names(vectors), expected_names)
    ):
        if actual != expected:
            raise ValueError(
                f"The features differ from the model's: feature {index} is {actual}, not {expected}."
            )


def drop_feature_metadata(vectors: DataFrame) -> DataFrame:
    """Convert to MLlib vectors and drop the feature names, which MLlib would otherwise serialize with every task."""
    return to_mllib_vectors(vectors).withMetadata("features", {})


@dataclass(frozen=True)
class ConversionModel:
    """A fitted MLlib model and the names of the features it was trained on.

    A regression model predicts each click's offset from ``baseline``.
    """

    learner: Model
    feature_names: list[str]
    baseline: float = 0.0

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with the conversion score ``prob``, without a shuffle."""
        validate_features(vectors, self.feature_names)
        predictions_df = self.learner.transform(drop_feature_metadata(vectors))
        if "probability" in predictions_df.columns:
            prob = positive_class(vector_to_array(col("probability")))
        else:
            prob = self.baseline + col("prediction")
        return predictions_df.select(
            *vectors.drop("features").columns, prob.alias("prob")
        )

    def save(self, store: Store, name: str, **provenance: object) -> None:
        """Save the model as a new version of ``models/<name>``, recording ``provenance`` in its model card."""
        folder = next_version(store, name)
        self.learner.save(store.path(f"{folder}/learner"))
        card = {
            "learner": type(self.learner).__name__,
            "feature_names": self.feature_names,
            "baseline": self.baseline,
        }
        publish_version(store, folder, {**provenance, **card})

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the current version of a saved model."""
        folder, card = current_version(store, name)
        model = MODEL_CLASSES[card["learner"]].load(store.path(f"{folder}/learner"))
        return cls(model, card["feature_names"], card["baseline"])


def next_version(store: Store, name: str) -> str:
    """Return the next version's folder. The current version stays intact and is served until the next is published."""
    return f"models/{name}/{max(_list_versions(store, name), default=0) + 1}"


def publish_version(store: Store, folder: str, card: Mapping[str, object]) -> None:
    """Write the model card (model type and feature names) and make this version the current one."""
    store.write_json(f"{folder}/card", card)
    store.mark_finished(folder)


def current_version(store: Store, name: str) -> tuple[str, dict]:
    """Return the folder and model card of the latest fully saved version."""
    for version in sorted(_list_versions(store, name), reverse=True):
        if store.is_finished(folder := f"models/{name}/{version}"):
            return folder, store.read_json(f"{folder}/card")
    raise FileNotFoundError(
        f"There is no saved model in {store.path(f'models/{name}')}."
    )


def _list_versions(store: Store, name: str) -> list[int]:
    return [int(child) for child in store.children(f"models/{name}") if child.isdigit()]
