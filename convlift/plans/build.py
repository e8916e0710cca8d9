"""Feature pipeline: the materialized stages between the source tables and the model-ready tables.

::

    lookup tables -> deduplicated by key -----------+
    click logs ----> usable clicks with appID ------+-> training set, scoring set
    installs ------> first install per user, app ---+
    train_clicks --> per-entity history ------------+
    train_clicks --> active minutes -> traffic -> window ratios

Intermediate stages hold raw, unencoded values.
Features are encoded in the final projection, after all shuffles.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull

from convlift import __version__
from convlift.functions.clock import MIN_TIME, MAX_TIME, is_valid_time
from convlift.functions.encoders import ExpressionEncoder
from convlift.functions.labels import LABEL_CUTOFF, is_positive
from convlift.operators import windows
from convlift.operators.clicks import (
    CLICK_TABLES,
    DIMENSION_KEYS,
    ENTITY_KEYS,
    filter_mature_clicks,
    deduplicate_dimension,
    with_app_id,
    with_attributes,
)
from convlift.operators.installs import USER_APP_KEYS, install_history, installed_flag
from convlift.operators.joins import SHUFFLE_REUSE_CONF, semi_join, lookup, lookup_each
from convlift.operators.layouts import FeatureLayout, standard_layout, window_tag
from convlift.operators.vectors import pack_flag_columns
from convlift.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
    sort_within_partitions,
    ensure_min_partitions,
    estimate_num_partitions,
    add_codegen_barrier,
)
from convlift.sources.store import Store
from convlift.sources.tables import read_table, get_schema, table_fingerprint

TRAINING_KEYS = [
    "row_id",
    "label",
    "creativeID",
    "userID",
    "positionID",
    "appID",
    "clickTime",
]
SCORING_KEYS = [*TRAINING_KEYS, "instanceID"]
# Clicks with the same time and creative share most features, so they compress much better when sorted together.
STORAGE_SORT_KEYS = ["clickTime", "appID", "creativeID"]

INSTALL_SOURCES = ("user_installedapps", "user_app_actions", "ad_creatives")
TRAINING_SOURCES = ("train_clicks", *DIMENSION_KEYS, *INSTALL_SOURCES)


@dataclass(frozen=True)
class Stage:
    """A table that can be materialized: its name in the store and the function that computes it."""

    name: str
    compute: Callable[[], DataFrame]


class FeatureBuild:
    """Defines the stages for one input and parameter set, and materializes any that are missing.

    A stage's name includes a hash of its parameters and source versions, so new clicks do not invalidate
    the user stage and a new cutoff does not invalidate the install stage. Versions are derived from source
    file sizes and modification times, unless ``input_version`` is provided.

    Window features are configured per entity: ``ratios`` lists the entities with overall traffic ratios over
    ``widths``, and ``histories`` lists those with per-ID history over ``history_widths``.

    A ``compact`` build is intended for model training, which scans the training set many times. It
    materializes `compact_training_set`, unless the wide table with one column per feature already exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        *,
        cutoff: int = LABEL_CUTOFF,
        widths: Sequence[int] = windows.PACKED_WIDTHS,
        ratios: Sequence[str] = ("user",),
        histories: Sequence[str] = (),
        history_widths: Sequence[int] = windows.MINUTE_WIDTHS,
        layout: FeatureLayout | None = None,
        input_version: str | None = None,
        compact: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = Store(spark, store_dir)
        self.cutoff = cutoff
        self.widths = list(widths)
        self.ratios = list(ratios) if widths else []
        self.histories = list(histories)
        self.history_widths = list(history_widths)
        self.layout = layout or standard_layout(
            len(widths), self.ratios, histories, history_widths
        )
        self.compact = compact
        self._substitutes: dict[str, tuple[DataFrame, str]] = {}
        self._input_version = input_version or (
            "scratch" if self.store.is_scratch else None
        )
        self._fingerprints: dict[str, str] = {}
        self._loaded: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def recipe(self) -> dict[str, object]:
        """Return all parameters that determine the feature values, as a config to save with a model."""
        return {**self._final_parameters(), "layout": self.layout.name}

    @classmethod
    def from_recipe(
        cls, spark: SparkSession, data_dir: str, store_dir: str, recipe: Mapping
    ) -> FeatureBuild:
        """Create a build that applies a saved `recipe` to the given input."""
        parameters = dict(recipe)
        features = dict(parameters.pop("features"))
        layout = FeatureLayout(
            parameters.pop("layout"),
            [ExpressionEncoder(*feature) for feature in features.items()],
            list(features),
        )
        return cls(spark, data_dir, store_dir, layout=layout, **parameters)

    def substitute(
        self,
        table: str,
        df: DataFrame,
        version_suffix: str,
        base_table: str | None = None,
    ) -> None:
        """Override a source table with ``df``. ``version_suffix`` is hashed into the names of dependent stages."""
        self._substitutes[table] = (
            df,
            f"{self._version(base_table or table)}, {version_suffix}",
        )

    def source(self, table: str) -> DataFrame:
        """Return the raw source table, or its override if one is registered."""
        if table in self._substitutes:
            return self._substitutes[table][0]
        return read_table(self.spark, self.data_dir, table)

    def stage(
        self,
        kind: str,
        sources: Iterable[str],
        compute: Callable[[], DataFrame],
        **parameters: object,
    ) -> Stage:
        """Declare a stage that depends on the given source tables and parameters."""
        return Stage(self.stage_name(kind, sources, **parameters), compute)

    def stage_name(
        self, kind: str, sources: Iterable[str], **parameters: object
    ) -> str:
        """Return a stage's path in the store, keyed by a hash of the code version, source versions and parameters."""
        cache_key = {
            "code": __version__,
            "sources": {table: self._version(table) for table in sources},
            **parameters,
        }
        return f"stages/{kind}/{hashlib.sha256(json.dumps(cache_key, sort_keys=True).encode()).hexdigest()[:16]}"

    def load(self, stage: Stage) -> DataFrame:
        """Load a stage from the store, materializing it first if no complete copy exists."""
        with self._locks.setdefault(stage.name, Lock()):
            if stage.name not in self._loaded:
                self._loaded[stage.name] = self.store.stage(stage.name, stage.compute)
            return self._loaded[stage.name]

    def view(self, stage: Stage) -> DataFrame:
        """Return a stage for a single pass: the stored copy if it exists, otherwise its unmaterialized plan."""
        return (
            self.load(stage)
            if self.store.is_finished(stage.name)
            else add_codegen_barrier(stage.compute())
        )

    def load_all(self, *stages: Stage) -> list[DataFrame]:
        """`load` several stages concurrently."""
        return run_concurrently(
            self.spark, [partial(self.load, stage) for stage in stages]
        )

    def rebuild(self, stage: Stage) -> DataFrame:
        """Recompute a stage and overwrite its stored copy. Upstream stages are reused."""
        self._loaded[stage.name] = self.store.write_table(stage.name, stage.compute())
        return self._loaded[stage.name]

    def dimension(self, table: str) -> Stage:
        """Return the stage for a dimension table, deduplicated by key."""
        return self.stage(
            table, [table], lambda: deduplicate_dimension(self.source(table), table)
        )

    def clicks(self, dataset_name: str) -> Stage:
        """Return the stage for 'train' or 'test' clicks with ``appID``. 'train' excludes immature negatives."""
        table = CLICK_TABLES[dataset_name]

        def compute() -> DataFrame:
            clicks_df = (
                self._labelled_clicks()
                if dataset_name == "train"
                else self.source(table)
            )
            return with_app_id(
                ensure_min_partitions(clicks_df),
                self.load(self.dimension("ad_creatives")),
            )

        return self.stage(
            table,
            [table, "ad_creatives"],
            compute,
            cutoff=self.cutoff if dataset_name == "train" else None,
        )

    def installs(self) -> Stage:
        """Return the stage with the first install time per user and advertised app."""

        def compute() -> DataFrame:
            return install_history(*(self.source(table) for table in INSTALL_SOURCES))

        return self.stage("installs", INSTALL_SOURCES, compute)

    def active_minutes(self, entity: str) -> Stage:
        """Return the stage that aggregates training clicks by entity ID and click time, excluding invalid times."""

        def compute() -> DataFrame:
            clicks_df = (
                self.load(self.clicks("train"))
                if entity == "app"
                else self._labelled_clicks()
            )
            return windows.aggregate_by_minute(
                clicks_df.filter(is_valid_time()), [ENTITY_KEYS[entity]]
            )

        return self.stage(
            f"{entity}_minutes",
            self._entity_sources(entity),
            compute,
            cutoff=self.cutoff,
        )

    def traffic(self, entity: str | None) -> Stage:
        """Return the stage counting conversions and distinct entity IDs (all clicks if no entity) per click time."""

        def compute() -> DataFrame:
            if entity is None:
                return windows.aggregate_by_minute(
                    self._labelled_clicks().filter(is_valid_time())
                )
            return windows.aggregate_distinct_traffic(
                self.view(self.active_minutes(entity))
            )

        return self.stage(
            f"{entity or 'click'}_traffic",
            self._entity_sources(entity),
            compute,
            cutoff=self.cutoff,
        )

    def window_ratios(self, entity: str = "user", tag: str = "") -> Stage:
        """Return the stage with an entity's traffic ratios at every training click time."""
        return self.stage(
            f"{entity}_windows",
            self._entity_sources(entity),
            lambda: windows.compute_traffic_ratios(
                self.load(self.traffic(entity)), self.widths, tag=tag
            ),
            cutoff=self.cutoff,
            widths=self.widths,
            tag=tag,
        )

    def calendar_ratios(self, entity: str) -> Stage:
        """Return the stage with an entity's traffic ratios at every valid time, precomputed for future clicks."""

        def compute() -> DataFrame:
            return self._ratios_at(
                entity,
                self.spark.range(MIN_TIME, MAX_TIME + 1).selectExpr(
                    "int(id) clickTime"
                ),
            )

        parameters = {"cutoff": self.cutoff, "widths": self.widths}
        return self.stage(
            f"{entity}_calendar_windows",
            self._entity_sources(entity),
            compute,
            **parameters,
        )

    def history(self, entity: str, dataset_name: str) -> Stage:
        """Return the stage with prior labelled clicks, conversions and rate per entity ID at a dataset's click times.

        A ``compact`` build stores only the counts, since the rates can be derived from them.
        """

        def compute() -> DataFrame:
            history_df = self._history_at(
                entity, self._whole_log(entity), self.load(self.clicks(dataset_name))
            )
            return (
                history_df.drop(*self._rates([entity])) if self.compact else history_df
            )

        parameters = {
            "clicks": self.clicks(dataset_name).name,
            "widths": self.history_widths,
        }
        return self.stage(
            f"{entity}_history", self._entity_sources(entity), compute, **parameters
        )

    def training_set(self) -> Stage:
        """Return the stage with `TRAINING_KEYS` and one column per feature for every usable labelled click."""
        return self.stage(
            "training_set",
            TRAINING_SOURCES,
            self.training_plan,
            **self._final_parameters(),
        )

    def compact_training_set(self) -> Stage:
        """Return `training_set` with bit-packed binary features. Ratios stay in separate stages, one row per time."""

        def compute() -> DataFrame:
            return pack_flag_columns(
                self.training_plan().drop(*self._ratio_features()),
                self.layout.flag_groups(),
            )

        return self.stage(
            "compact_training_set",
            TRAINING_SOURCES,
            compute,
            **self._final_parameters(),
        )

    def training_plan(self, *, in_log_order: bool = False) -> DataFrame:
        """Build the training set plan from the materialized stages. Rows are sorted before encoding.

        Extra columns from a click log override are passed through alongside the keys.
        """
        ratio_stages = self._ratio_stages()
        df = self._enriched_set("train", *ratio_stages.values())
        if in_log_order:
            num_partitions = estimate_num_partitions(
                df, self.load(self.clicks("train")).count()
            ) or get_shuffle_partitions(self.spark)
            df = df.repartitionByRange(num_partitions, "row_id")
        df = sort_within_partitions(
            df, *(["row_id"] if in_log_order else STORAGE_SORT_KEYS)
        )
        extra_cols = (
            self.source("train_clicks").drop(*get_schema("train_clicks").names).columns
        )
        return self._encoded(
            self._with_ratios(df, ratio_stages), [*extra_cols, *TRAINING_KEYS]
        )

    def extended_training_set(
        self, existing_df: DataFrame, new_clicks_df: DataFrame
    ) -> Stage:
        """Return a `training_set` stage built incrementally from an existing training set and newly appended clicks.

        Only the ratios can change for existing rows, and those are broadcast, so only new clicks need enrichment.
        """
        if self.histories:
            raise ValueError(
                "New clicks change the histories of earlier ones, so these need a full build."
            )

        def compute() -> DataFrame:
            ratio_stages = self._ratio_stages()
            self.load_all(*ratio_stages.values(), *self.lookup_stages())
            clicks_df = with_app_id(
                filter_mature_clicks(new_clicks_df, self.cutoff),
                self.load(self.dimension("ad_creatives")),
            )
            enriched_df = self._enriched(
                clicks_df, self.load(self.installs()), self.dimensions(), {}
            )
            new_df = sort_within_partitions(enriched_df, *STORAGE_SORT_KEYS)
            ratio_cols = {
                name
                for stage in ratio_stages.values()
                for name in self.load(stage).drop("clickTime").columns
            }
            exprs = {
                name: self.layout.features[name] if name in ratio_cols else f"`{name}`"
                for name in existing_df.columns
            }
            columns = [f"{expr} AS `{name}`" for name, expr in exprs.items()]
            updated_df = self._with_ratios(
                existing_df.drop(*ratio_cols), ratio_stages
            ).selectExpr(*columns)
            keys = existing_df.drop(*self.layout.names).columns
            return updated_df.unionByName(
                self.layout.encode(self._with_ratios(new_df, ratio_stages), keys)
            )

        return Stage(self.training_set().name, compute)

    def scoring_set(self) -> Stage:
        """Return the stage with `SCORING_KEYS` and the training features per test click. History excludes test clicks."""

        def compute() -> DataFrame:
            df = sort_within_partitions(
                self._enriched_set("test", *map(self.traffic, self.ratios)),
                *STORAGE_SORT_KEYS,
            )
            for entity in self.ratios:
                df = windows.join_ratios_by_time(
                    df, self._ratios_at(entity, self.load(self.clicks("test")))
                )
            return self._encoded(df, SCORING_KEYS)

        return self.stage(
            "scoring_set",
            ("test_clicks", *TRAINING_SOURCES),
            compute,
            **self._final_parameters(),
        )

    def final_stages(self) -> list[Stage]:
        """Return the training set and scoring set stages."""
        return [self.training_set(), self.scoring_set()]

    def serving_stages(self) -> list[Stage]:
        """Return the stages that `serving_rows` reads."""
        return [*map(self.calendar_ratios, self.ratios), *self.lookup_stages()]

    def serving_rows(self, clicks_df: DataFrame) -> DataFrame:
        """Compute the scoring set rows for a batch of clicks with ``appID``.

        Stages that grow with the data are first filtered to the batch's keys, so shuffles scale with the batch size.
        """

        def filter_to_batch(lookup_df: DataFrame, *keys: str) -> DataFrame:
            return semi_join(lookup_df, clicks_df.select(*keys))

        dimensions = self.dimensions()
        dimensions["user_profiles"] = filter_to_batch(
            dimensions["user_profiles"], "userID"
        )
        logs = {
            entity: filter_to_batch(self._whole_log(entity), ENTITY_KEYS[entity])
            for entity in self.histories
        }
        histories = {
            entity: self._history_at(entity, log_df, clicks_df)
            for entity, log_df in logs.items()
        }
        df = self._enriched(
            clicks_df,
            filter_to_batch(self.load(self.installs()), *USER_APP_KEYS),
            dimensions,
            histories,
        )
        for entity in self.ratios:
            df = windows.join_ratios_by_time(
                df,
                filter_to_batch(self.load(self.calendar_ratios(entity)), "clickTime"),
            )
        return self._encoded(df, SCORING_KEYS)

    def lookup_stages(self) -> list[Stage]:
        """Return the install, user, ad, placement and app lookup stages."""
        return [self.installs(), *map(self.dimension, DIMENSION_KEYS)]

    def dimensions(self) -> dict[str, DataFrame]:
        """Load all four deduplicated dimension tables, keyed by table name."""
        return dict(
            zip(DIMENSION_KEYS, self.load_all(*map(self.dimension, DIMENSION_KEYS)))
        )

    def load_training_set(self) -> DataFrame:
        """Load the training set's keys and all features. A ``compact`` build may return bit-packed features."""
        if not self.compact or self.store.is_finished(self.training_set().name):
            return self.load(self.training_set())
        df = self._with_ratios(
            self.load(self.compact_training_set()), self._ratio_stages()
        )
        return df.withColumns(
            {
                name: F.expr(self.layout.features[name])
                for name in self._ratio_features()
            }
        )

    def training_rows(self) -> DataFrame:
        """Load the training set, write its manifest, and report its size."""
        df = self.load_training_set()
        counts = df.agg(
            count("*").alias("rows"), count_if(is_positive()).alias("positives")
        ).first()
        self.store.write_manifest(self.layout.name, self.layout.names)
        self.store.report(
            f"training_set_{self.layout.name}",
            {**counts.asDict(), "features": len(self.layout.names)},
        )
        return df

    def model_inputs(self) -> list[DataFrame]:
        """Load the training and scoring DataFrames."""
        return self.run_loads(
            self.training_rows, partial(self.load, self.scoring_set())
        )

    def run_loads(self, *loaders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Load the final tables, cleaning up each stage's shuffle files as soon as it is materialized.

        Loaders run concurrently, or sequentially in a ``compact`` build so only one table's shuffle files are on disk.
        """
        with session_settings(
            self.spark,
            SHUFFLE_CLEANUP_SETTINGS | (SHUFFLE_REUSE_CONF if self.histories else {}),
        ):
            return run_concurrently(
                self.spark, loaders, at_once=1 if self.compact else len(loaders)
            )

    def _enriched_set(self, dataset_name: str, *extra_stages: Stage) -> DataFrame:
        """Enrich a dataset's clicks with all ID-based lookups, materializing ``extra_stages`` concurrently."""
        history_stages = {
            entity: self.history(entity, dataset_name) for entity in self.histories
        }
        clicks_df, *_ = self.load_all(
            self.clicks(dataset_name),
            *extra_stages,
            *self.lookup_stages(),
            *history_stages.values(),
        )
        histories = {
            entity: self.load(stage) for entity, stage in history_stages.items()
        }
        return self._enriched(
            clicks_df, self.load(self.installs()), self.dimensions(), histories
        )

    def _enriched(
        self,
        clicks_df: DataFrame,
        installs_df: DataFrame,
        dimensions: Mapping[str, DataFrame],
        histories: Mapping[str, DataFrame],
    ) -> DataFrame:
        """Add the ``installed`` flag, the user, ad, placement and app attributes, and each entity's history counts."""
        df = with_attributes(clicks_df, dimensions, installs=installs_df).withColumn(
            "installed", installed_flag()
        )
        histories_by_key = {
            ENTITY_KEYS[entity]: history_df.drop(*self._rates([entity]))
            for entity, history_df in histories.items()
        }
        return lookup_each(df, histories_by_key, "clickTime", keys_from=clicks_df)

    def _encoded(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Encode enriched rows as features. Rates compress poorly, so they are computed after all shuffles and sorts."""
        return self.layout.encode(
            df.withColumns(self._rates(self.histories)), passthrough_cols
        )

    def _rates(self, entities: Sequence[str]) -> dict[str, Column]:
        rate_groups = (
            windows.history_rate_columns(f"{entity}_", self.history_widths)
            for entity in entities
        )
        return {name: rate for group in rate_groups for name, rate in group.items()}

    def _ratio_stages(self) -> dict[str, Stage]:
        return {
            entity: self.window_ratios(entity, window_tag(entity))
            for entity in self.ratios
        }

    def _ratio_features(self) -> list[str]:
        tables = map(self.load, self._ratio_stages().values())
        return [
            name
            for ratios_df in tables
            for name in ratios_df.columns
            if name in self.layout.features
        ]

    def _with_ratios(
        self, df: DataFrame, ratio_stages: Mapping[str, Stage]
    ) -> DataFrame:
        for entity, stage in ratio_stages.items():
            df = windows.join_ratios_by_time(
                df, self.load(stage), only_where=isnotnull(ENTITY_KEYS[entity])
            )
        return df

    def _labelled_clicks(self) -> DataFrame:
        return filter_mature_clicks(self.source("train_clicks"), self.cutoff)

    def _whole_log(self, entity: str) -> DataFrame:
        log_df = self.source("train_clicks")
        return (
            with_app_id(log_df, self.load(self.dimension("ad_creatives")))
            if entity == "app"
            else log_df
        )

    def _ratios_at(self, entity: str, clicks_df: DataFrame) -> DataFrame:
        return windows.compute_traffic_ratios(
            self.load(self.traffic(entity)),
            self.widths,
            at=clicks_df,
            tag=window_tag(entity),
        )

    def _history_at(
        self, entity: str, log_df: DataFrame, clicks_df: DataFrame
    ) -> DataFrame:
        history_df = windows.compute_history_as_of(
            log_df, clicks_df, [ENTITY_KEYS[entity]], self.history_widths
        )
        names = windows.history_column_names(self.history_widths)
        return history_df.withColumnsRenamed(
            {name: f"{entity}_{name}" for name in names}
        )

    def _final_parameters(self) -> Mapping[str, object]:
        features = [[name, self.layout.features[name]] for name in self.layout.names]
        window_parameters = {
            "ratios": self.ratios,
            "histories": self.histories,
            "history_widths": self.history_widths,
        }
        return {
            "cutoff": self.cutoff,
            "widths": self.widths,
            **window_parameters,
            "features": features,
        }

    def _version(self, table: str) -> str:
        if table in self._substitutes:
            return self._substitutes[table][1]
        if self._input_version is not None:
            return self._input_version
        if table not in self._fingerprints:
            self._fingerprints[table] = table_fingerprint(
                self.spark, self.data_dir, table
            )
        return self._fingerprints[table]

    @staticmethod
    def _entity_sources(entity: str | None) -> list[str]:
        return ["train_clicks", "ad_creatives"] if entity == "app" else ["train_clicks"]
