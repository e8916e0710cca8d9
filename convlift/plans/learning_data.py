"""Model inputs built from click features and sparse sample files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode

from convlift.models.boosting import prepare_for_boosting
from convlift.operators import sparse
from convlift.operators.sampling import with_ordered_split
from convlift.operators.vectors import to_dense_vectors, to_sparse_vectors
from convlift.plans.build import FeatureBuild
from convlift.runtime import ensure_min_partitions

# Fraction of the training clicks that precedes the holdout, and the fraction of those used for fitting.
TRAIN_FRACTION = 0.85

LABELLED_COLUMNS = ["row_id", "label"]
SCORING_COLUMNS = ["row_id", "instanceID"]


def split_click_vectors(
    build: FeatureBuild,
    split_names: Sequence[str],
    fractions: Sequence[float],
    prepare: Callable[[DataFrame], DataFrame] = prepare_for_boosting,
) -> DataFrame:
    """Return the training set as feature vectors ready for fitting, with ``split_name`` assigned in log order."""
    (training_df,) = build.run_loads(build.load_training_set)
    split_df = with_ordered_split(training_df, split_names, fractions)
    return prepare(
        to_dense_vectors(
            split_df, build.layout.names, [*LABELLED_COLUMNS, "split_name"], plain=True
        )
    )


def training_click_vectors(build: FeatureBuild) -> DataFrame:
    """Return the first `TRAIN_FRACTION` of the training set as feature vectors ready for fitting."""
    return filter_splits(
        split_click_vectors(build, ("fit", "holdout"), [TRAIN_FRACTION]), "fit"
    )


def scoring_click_vectors(build: FeatureBuild, *, plain: bool = False) -> DataFrame:
    """Return the scoring set as MLlib vectors, or as plain vectors if ``plain`` is set."""
    return to_dense_vectors(
        build.load(build.scoring_set()),
        build.layout.names,
        SCORING_COLUMNS,
        plain=plain,
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split_name").isin(*split_names))


def load_parsed_samples(build: FeatureBuild, num_features: int) -> DataFrame:
    """Parse and store all sample files once, report the invalid line count and return the valid samples."""

    def parse() -> DataFrame:
        return sparse.parse_samples(
            ensure_min_partitions(build.source("libsvm_samples")), num_features
        )

    parsed_df = build.load(
        build.stage("samples", ["libsvm_samples"], parse, width=num_features)
    )
    counts = parsed_df.agg(
        count("*").alias("lines"), count_if(~col("is_valid")).alias("invalid_lines")
    ).first()
    build.store.report("samples", counts.asDict())
    return parsed_df.filter("is_valid")


def find_splittable_features(
    training_df: DataFrame, feature_names: Sequence[str], min_leaf_rows: int
) -> dict[int, str]:
    """Return an index-to-name mapping of the features a tree could split on. Feature 0 is always included.

    A feature with fewer than ``min_leaf_rows`` entries cannot produce a valid split. MLlib would still
    process it for every row and tree level, since it treats sparse vectors as dense.
    """
    entry_counts_df = (
        training_df.select(explode("indexes").alias("feature"))
        .groupBy("feature")
        .count()
    )
    frequent_indexes = {
        row.feature
        for row in entry_counts_df.filter(col("count") >= min_leaf_rows).collect()
    }
    return {index: feature_names[index] for index in sorted(frequent_indexes | {0})}


def build_sample_vectors(
    parsed_df: DataFrame,
    features: Mapping[int, str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Convert parsed samples to plain vectors of ``features``, an index-to-name mapping in ascending index order."""
    selected_df = sparse.keep_features(parsed_df, list(features), passthrough_columns)
    return to_sparse_vectors(
        selected_df, list(features.values()), passthrough_columns, plain=True
    )
