"""Jobs that build user, ad, placement, app and click features, and the training and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from convlift.functions.labels import LABEL_CUTOFF
from convlift.operators import layouts
from convlift.operators.clicks import (
    DIMENSION_KEYS,
    deduplicate_dimension,
    with_attributes,
)
from convlift.operators.installs import USER_APP_KEYS, installed_flag
from convlift.operators.joins import lookup
from convlift.operators.layouts import (
    DIMENSION_ENCODERS,
    encoded_columns,
    matched_key_column,
)
from convlift.operators.profile import feature_statistics
from convlift.plans.build import INSTALL_SOURCES, TRAINING_KEYS, FeatureBuild
from convlift.runtime import run_concurrently, add_codegen_barrier
from convlift.sources.store import Store

CLICK_COLUMNS = [
    "row_id",
    "instanceID",
    "label",
    "clickTime",
    "conversionTime",
    "creativeID",
    "userID",
    "positionID",
    "connectionType",
    "telecomsOperator",
    "appID",
]

FEATURE_TOTAL_COLUMNS = [
    "feature_name",
    "feature_index",
    "row_count",
    "nonzero_count",
    "value_sum",
]

# (cutoff, input version): an initial request, a different cutoff, a repeat of the first, and a different version.
STAGE_REQUESTS = ((270000, "a"), (280000, "a"), (270000, "a"), (270000, "b"))

_AGE_OR_NULL = "double(known_age) AS age"


def user_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode each user as 47 features: age, four one-hot attributes, and binary-encoded hometown and residence."""
    return _load_encoded_dimension(
        FeatureBuild(spark, data_dir, store_dir), "user_profiles", _AGE_OR_NULL
    )


def creative_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode each creative as 50 features: binary-encoded ad, campaign, advertiser and app IDs, plus platform."""
    return _load_encoded_dimension(
        FeatureBuild(spark, data_dir, store_dir), "ad_creatives"
    )


def position_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode each placement's site set and type as nine one-hot features."""
    return _load_encoded_dimension(
        FeatureBuild(spark, data_dir, store_dir), "ad_positions"
    )


def app_category_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Encode the two levels of each app's category as 18 one-hot features."""
    return _load_encoded_dimension(
        FeatureBuild(spark, data_dir, store_dir), "app_categories"
    )


def click_actions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Union the training and test clicks, dropping immature training negatives and adding the advertised app ID."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    train, test = build.load_all(build.clicks("train"), build.clicks("test"))
    return union_train_test(train, test).select("set_name", *CLICK_COLUMNS)


def click_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Build the 133 static features for each training click. Unmatched dimension lookups produce nulls."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)

    def compute() -> DataFrame:
        feature_exprs = [_AGE_OR_NULL, *encoded_columns(layouts.CONTEXT)]
        for table, key in DIMENSION_KEYS.items():
            feature_exprs += encoded_columns(
                DIMENSION_ENCODERS[table], only_with=matched_key_column(key)
            )
        return _clicks_with_attributes(build).selectExpr(*TRAINING_KEYS, *feature_exprs)

    stage = build.stage(
        "click_features", ["train_clicks", *DIMENSION_KEYS], compute, cutoff=cutoff
    )
    return layouts.STATIC.grouped(build.load(stage))


def installed_feature(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Flag training clicks whose user had already installed the app, with and without same-minute installs."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)

    def compute() -> DataFrame:
        clicks, installs = build.load_all(build.clicks("train"), build.installs())
        flags = [
            installed_flag().alias("installed"),
            installed_flag(strict=True).alias("installed_strict"),
        ]
        return lookup(clicks, installs, USER_APP_KEYS).select(
            "row_id", *USER_APP_KEYS, *flags
        )

    return build.load(
        build.stage(
            "installed", ["train_clicks", *INSTALL_SOURCES], compute, cutoff=cutoff
        )
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Build the training table: keys, label and 156 features for every click with a mature label."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    return build.layout.grouped(build.training_rows())


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Build the scoring table with the training feature layout, using only training history."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    return build.layout.grouped(build.load(build.scoring_set()))


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Export the training set to CSV in log order for external ML tools, and compute feature totals from the export."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    training_df = build.training_plan(in_log_order=True)
    build.store.write_csv(
        "exports/training_set",
        training_df,
        rows=build.load(build.clicks("train")).count(),
    )
    exported_df = spark.read.csv(
        build.store.path("exports/training_set"),
        training_df.schema,
        header=True,
        enforceSchema=False,
    )
    return feature_statistics(exported_df, build.layout.names).select(
        *FEATURE_TOTAL_COLUMNS
    )


def layout_one_hot_age(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Build the training table with 205 features: one-hot age, binary-encoded app category, no window features."""
    build = FeatureBuild(
        spark, data_dir, store_dir, cutoff=cutoff, widths=(), layout=layouts.ONE_HOT_AGE
    )
    build.store.write_manifest(build.layout.name, build.layout.names)
    return build.layout.grouped(
        build.view(build.training_set()), keep=["row_id", "label"]
    )


def layout_id_bits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Encode each training click's dimension attributes, including binary-encoded user, creative and placement IDs."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    layout = layouts.ID_BITS
    build.store.write_manifest(layout.name, layout.names)
    return layout.grouped(
        add_codegen_barrier(
            layout.encode(_clicks_with_attributes(build), ["row_id", "label"])
        )
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: int = LABEL_CUTOFF,
) -> DataFrame:
    """Rebuild the final training and scoring tables, reusing materialized stages, and return feature totals."""
    build = FeatureBuild(spark, data_dir, store_dir, cutoff=cutoff)
    tables = run_concurrently(
        spark, [partial(build.rebuild, stage) for stage in build.final_stages()]
    )
    build.store.write_manifest(build.layout.name, build.layout.names)
    totals = union_train_test(
        *(
            feature_statistics(table, build.layout.names, columnar=True)
            for table in tables
        )
    )
    return totals.select("set_name", *FEATURE_TOTAL_COLUMNS)


def feature_table_materialize(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    requests: Sequence[tuple[int, str]] = STAGE_REQUESTS,
) -> DataFrame:
    """Materialize the click stage for each cutoff and input version, and report which requests reused stored output."""
    store_root = Store(spark, store_dir).root
    summaries = []
    for request_no, (cutoff, version) in enumerate(requests, start=1):
        build = FeatureBuild(
            spark, data_dir, store_root, cutoff=cutoff, input_version=version
        )
        stage = build.clicks("train")
        reused = build.store.is_finished(stage.name)
        summaries.append(
            build.load(stage).agg(
                lit(request_no).alias("request_no"),
                lit(cutoff).alias("cutoff"),
                lit(version).alias("input_version"),
                lit(reused).alias("reused"),
                count("*").alias("row_count"),
                count_if(col("label") >= 1).alias("positives"),
                count("appID").alias("with_app"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union training and test rows, tagged by ``set_name``. Columns missing from either side are filled with nulls."""
    tagged_dfs = [
        df.select(lit(name).alias("set_name"), "*")
        for name, df in (("train", train), ("test", test))
    ]
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def _load_encoded_dimension(
    build: FeatureBuild, table: str, *leading_exprs: str
) -> DataFrame:
    feature_exprs = [*leading_exprs, *encoded_columns(DIMENSION_ENCODERS[table])]

    def compute() -> DataFrame:
        return deduplicate_dimension(build.source(table), table).selectExpr(
            DIMENSION_KEYS[table], *feature_exprs
        )

    return build.load(
        build.stage(f"{table}_features", [table], compute, features=feature_exprs)
    )


def _clicks_with_attributes(build: FeatureBuild) -> DataFrame:
    clicks, *_ = build.load_all(
        build.clicks("train"), *map(build.dimension, DIMENSION_KEYS)
    )
    return with_attributes(clicks, build.dimensions())
