"""Trains boosted trees with MLlib's algorithm on tables too large for MLlib's cache of four bytes per value.

Rows are binned once into compact blocks. Each tree level runs one Spark job that aggregates gradients per node and
bin, for the smaller child of each split only. The sums are integers and rows are sampled by ``row_id``, so a given
seed produces the same trees regardless of partitioning.
"""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64
from pyspark.sql.types import StructType

from convlift.functions.labels import is_positive
from convlift.functions.scores import is_finite
from convlift.models.histograms import (
    MAX_BINS,
    Block,
    Condensed,
    PackingLayout,
    Patterns,
    compute_bin_edges,
    to_coo_entries,
    downcast_unsigned,
    pack_gradients_and_counts,
)
from convlift.models.routing import Router, Tree, add_tree_outputs, sum_tree_outputs
from convlift.operators.sampling import ClassCounts
from convlift.operators.vectors import entry_columns, feature_names

if TYPE_CHECKING:
    from convlift.models.boosting import BoostingSettings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are computed from a sample of about this many rows. All rows are binned and used in training.
EDGE_SAMPLE_ROWS = 10_000
MIN_ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 3_500_000
MAX_BYTES_PER_TASK = 160 * 2**20
# Gradients are quantised to this fraction of the largest absolute target, so per-task sums stay exact in a double.
GRADIENT_UNIT = 2.0**-29
# Merge the per-task histograms with a shuffle before collecting if their total cell count exceeds this.
MAX_COLLECTED_CELLS = 2**21
CHECKPOINT_INTERVAL = 64
# Number of Arrow batches that are dictionary-encoded together during scoring.
BATCHES_PER_SCORING = 50
# A pass allocates far fewer Python objects than this, so a higher count means the worker just imported libraries.
MAX_SWEPT_OBJECTS = 30_000


@dataclass
class Node:
    """A tree node with its gradient sum, row count and positive count. The right child is at ``left + 1``."""

    sums: np.ndarray
    left: int | None = None
    feature: int = 0
    last_bin: int = 0
    gain: float = 0.0


@dataclass(frozen=True)
class PackedModel:
    """A tree ensemble for packed rows. ``to_prob`` takes the margin, the first tree's output and the round count."""

    packing: PackingLayout
    edges: np.ndarray
    trees: list[Tree]
    to_prob: Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class PackedRows:
    """``num_rows`` rows cached as blocks on the executors, with each model's summed tree outputs in ``margins``.

    ``num_fits`` is the number of fits sharing the cluster, including this one. Nothing is checkpointed: when the
    lineage gets long, margins are recomputed from the shuffled chunks, so the rows are stored on disk only once.
    """

    def __init__(
        self,
        rows: DataFrame,
        num_rows: int,
        models: Sequence[PackedModel],
        num_fits: int,
    ):
        packing = models[0].packing
        edges = models[0].edges
        cores = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / math.sqrt(num_fits)
        )
        limit = min(MAX_ROWS_PER_TASK, MAX_BYTES_PER_TASK / len(packing.byte_sizes))
        self.tasks = max(
            min(
                cores * math.ceil(num_rows / (cores * limit)),
                math.ceil(num_rows / MIN_ROWS_PER_TASK),
            ),
            1,
        )
        keep = rows.drop("features").columns
        entries_df = rows.select(*keep, *entry_columns(rows))
        pack = partial(_packed, packing, edges, keep)
        self._pieces = (
            entries_df.mapInArrow(pack, "piece binary").repartition(self.tasks).rdd
        )
        self._start = self._pieces.mapPartitions(
            partial(_pack_partition, packing, len(models))
        )
        self._models = models
        self._rounds = 0
        self._links = 0
        self._cached: list[RDD] = []
        self.advance(0)

    def advance(self, rounds: int) -> None:
        """Update the margins to the given round. The update is lazy and runs as part of the next job."""
        source, start = (
            (self._cached[-1], self._rounds)
            if self._links % CHECKPOINT_INTERVAL
            else (self._start, 0)
        )
        step = partial(
            _update_margins, [model.trees[start:rounds] for model in self._models]
        )
        self._cached.append(
            source.mapPartitions(partial(_apply_to_blocks, step)).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        self._rounds, self._links = rounds, self._links + 1

    def map_tasks(self, step: Callable[[Patterns, list[Block]], Iterable]) -> RDD:
        """Apply ``step`` to the patterns and blocks of each partition."""
        return self._cached[-1].mapPartitions(partial(_apply_to_blocks, step))

    def drop_outdated(self) -> None:
        """Unpersist stale margins. Call this after a job has materialised the current ones."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()

    def close(self) -> None:
        """Unpersist the cached rows and remove their shuffle files."""
        while self._cached:
            self._cached.pop().unpersist()
        self._pieces.cleanShuffleDependencies()


class PackedFit:
    """Trains one model per candidate configuration to predict ``label`` from ``features``. Requires a ``row_id``.

    All candidates must have the same `BoostingSettings.row_form`. They share the packed rows and every data pass.
    """

    def __init__(
        self,
        vectors: DataFrame,
        counts: ClassCounts,
        candidates: Sequence[BoostingSettings],
        num_fits: int,
    ):
        self._spark = vectors.sparkSession
        self._candidates = candidates
        settings = candidates[0]
        self._extra_weight = counts.positive_weight - 1 if settings.balanced else 0.0
        baseline = settings.baseline(counts)
        target = (
            col("label") - baseline
            if settings.loss == "squared"
            else 2 * is_positive().cast("double") - 1
        )
        validated_target = when(is_finite(col("label")), target).otherwise(
            raise_error("Labels must be finite.")
        )
        key = xxhash64("row_id", lit(settings.seed)).alias("key")
        train_df = vectors.select(
            key,
            validated_target.alias("target"),
            is_positive().alias("positive"),
            "features",
        )
        self._unit = GRADIENT_UNIT * train_df.agg(F.max(F.abs("target"))).first()[0]
        sample = train_df.filter(pmod("key", lit(counts.rows)) < EDGE_SAMPLE_ROWS)
        sample = (
            sample.select("key", "positive", *entry_columns(train_df))
            .toArrow()
            .sort_by("key")
        )
        self._packing, self._edges = self._binning(
            *sample.combine_chunks().to_batches(), len(feature_names(vectors))
        )
        self._feature_of = np.arange(len(self._edges)).repeat(self._packing.bins)

        inverse_links = [
            partial(_compute_probabilities, config.loss, baseline, config.rate)
            for config in candidates
        ]
        self.models = [
            PackedModel(self._packing, self._edges, [], to_prob)
            for to_prob in inverse_links
        ]
        self._nodes: list[list[Node]] = []
        uses_subsampling = any(config.row_share != 1 for config in candidates)
        self._rows = PackedRows(
            train_df if uses_subsampling else train_df.drop("key"),
            counts.rows,
            self.models,
            num_fits,
        )

    def grow(self, rounds: int) -> None:
        """Train up to ``rounds`` trees, fitting the first to the target and the rest to the pseudo-residuals."""
        for round_idx in range(len(self.models[0].trees), rounds):
            gradient = partial(
                _compute_gradients,
                self._candidates[0].loss if round_idx else None,
                self._unit,
                self._extra_weight,
            )
            growers = [
                self._growth(candidate, round_idx)
                for candidate in range(len(self.models))
            ]
            hists = dict.fromkeys(range(len(growers)))
            while requests := {
                i: request for i in hists if (request := growers[i].send(hists[i]))
            }:
                hists = self._histograms(requests, gradient)
            self._rows.advance(round_idx + 1)

    def mllib_trees(self, start: int, stop: int) -> list[JavaObject]:
        """Convert a range of trees to MLlib models for scoring and saving. Requires a single-candidate fit.

        Impurities are left as NaN because gains are computed without them.
        """
        jvm = self._spark._jvm
        gateway = self._spark.sparkContext._gateway
        spark = jvm.org.apache.spark
        leaf, inner, split = (
            getattr(spark.ml.tree, name)
            for name in ("LeafNode", "InternalNode", "ContinuousSplit")
        )
        calculator = spark.mllib.tree.impurity.VarianceCalculator
        double = jvm.double
        tree = spark.ml.regression.DecisionTreeRegressionModel

        def build_node(nodes: Sequence[Node], node_id: int) -> JavaObject:
            node = nodes[node_id]
            weight = float(self._weight(node.sums))
            mean = float(self._mean(node.sums))
            moments = gateway.new_array(double, 3)
            moments[0], moments[1] = weight, weight * mean
            statistics = calculator(moments, int(node.sums[1]))
            if node.left is None:
                return leaf(mean, math.nan, statistics)
            rule = split(node.feature, float(self._edges[node.feature, node.last_bin]))
            children = build_node(nodes, node.left), build_node(nodes, node.left + 1)
            return inner(mean, math.nan, node.gain, *children, rule, statistics)

        return [
            tree(build_node(nodes, 0), len(self._edges))
            for nodes in self._nodes[start:stop]
        ]

    def close(self) -> None:
        """Release the packed rows cached on the executors."""
        self._rows.close()

    def _binning(
        self, sample: pa.RecordBatch, num_features: int
    ) -> tuple[PackingLayout, np.ndarray]:
        rows, features, values = to_coo_entries(sample)
        weights = 1 + self._extra_weight * sample["positive"].to_numpy(
            zero_copy_only=False
        )
        sizes = np.bincount(features, minlength=num_features)
        edges = []
        for entries in np.split(
            np.argsort(features, kind="stable"), sizes.cumsum()[:-1]
        ):
            feature_values = values[entries]
            mass = weights[rows[entries]]
            if len(entries) < len(weights):
                feature_values = np.append(feature_values, 0.0)
                mass = np.append(mass, weights.sum() - mass.sum())
            edges.append(compute_bin_edges(feature_values, mass))
        padded = np.array(
            [np.append(cuts, [np.inf] * (MAX_BINS - 1 - len(cuts))) for cuts in edges]
        )
        return PackingLayout(edges, sample), padded

    def _growth(
        self, candidate: int, round_idx: int
    ) -> Generator[tuple | None, dict[int, np.ndarray], None]:
        """Grow a candidate's next tree, yielding one histogram request per level and None when finished."""
        settings, rules = self._candidates[candidate], {}
        rng = np.random.default_rng([settings.seed % 2**64, round_idx])
        sampler = partial(
            _subsample_mask, np.uint32(rng.integers(2**32) | 1), settings.row_share
        )
        hists = yield rules, [0], sampler
        nodes = [Node(hists[0][: self._packing.bins[0]].sum(axis=0))]
        for depth in range(1, settings.depth + 1):
            children = {}
            for node_id in sorted(hists):
                if self._split(
                    nodes, node := nodes[node_id], hists[node_id], settings, rng
                ):
                    rules[node_id] = self._packing.rule(
                        node.feature, node.last_bin, node.left
                    )
                    children[node_id] = sorted(
                        (node.left, node.left + 1),
                        key=lambda child: nodes[child].sums[1],
                    )
            if depth == settings.depth or not children:
                break
            smaller = yield rules, [small for small, _ in children.values()], sampler
            hists = smaller | {
                large: hists[parent] - smaller[small]
                for parent, (small, large) in children.items()
            }

        outputs = self._mean(np.array([node.sums for node in nodes])) * (
            settings.step if round_idx else 1.0
        )
        leaves = {
            node_id: output
            for node_id, output in enumerate(outputs.tolist())
            if node_id not in rules
        }
        self.models[candidate].trees.append((rules, leaves))
        if len(self.models) == 1:
            self._nodes.append(nodes)
        yield None

    def _histograms(
        self, requests: Mapping[int, tuple], gradient: Callable
    ) -> dict[int, dict[int, np.ndarray]]:
        """Compute the histograms of every candidate's requested nodes in a single pass over the blocks."""
        partial_sums = self._rows.map_tasks(
            partial(_summed, self._packing, requests, gradient)
        )
        num_nodes = sum(len(node_ids) for _, node_ids, _ in requests.values())
        num_reducers = math.ceil(
            self._rows.tasks * num_nodes * len(self._feature_of) / MAX_COLLECTED_CELLS
        )
        if num_reducers > 1:
            partial_sums = partial_sums.reduceByKey(
                self._packing.merged, min(num_reducers, num_nodes)
            )
        parts_by_key = defaultdict(list)
        for key, part in partial_sums.collect():
            parts_by_key[key].append(part)
        if num_reducers > 1:
            partial_sums.cleanShuffleDependencies()
        self._rows.drop_outdated()
        hists = {
            key: self._packing.expanded(*parts) for key, parts in parts_by_key.items()
        }
        return {
            i: {node: hists[i, node] for node in node_ids}
            for i, (_, node_ids, _) in requests.items()
        }

    def _split(
        self,
        nodes: list[Node],
        node: Node,
        hist: np.ndarray,
        settings: BoostingSettings,
        rng: np.random.Generator,
    ) -> bool:
        """Apply a node's best valid split and append its children. Return False if no split has sufficient gain."""
        features = self._feature_of
        num_features = len(self._edges)
        min_rows = max(settings.min_leaf_rows, 1)
        sampled = rng.permutation(num_features) < math.ceil(
            settings.feature_share * num_features
        )
        if node.sums[1] < 2 * min_rows:
            return False
        cumulative = hist.cumsum(axis=0)
        num_left = cumulative[:, 1] - features * node.sums[1]
        slots = np.flatnonzero(
            sampled.take(features)
            & (num_left >= min_rows)
            & (num_left <= node.sums[1] - min_rows)
        )
        if not len(slots):
            return False
        left = (
            cumulative.T.take(slots, axis=1) - node.sums[:, None] * features.take(slots)
        ).T
        right = node.sums - left
        balance = (
            self._weight(left) * self._weight(right) / self._weight(node.sums) ** 2
        )
        gains = balance * (self._mean(left) - self._mean(right)) ** 2
        best = gains.argmax()
        if gains[best] <= 0 or gains[best] < settings.min_gain:
            return False
        node.left, node.feature, node.gain = (
            len(nodes),
            int(features[slots[best]]),
            float(gains[best]),
        )
        node.last_bin = int(slots[best] - self._packing.first_slot[node.feature])
        nodes += [Node(left[best].copy()), Node(right[best].copy())]
        return True

    def _weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[..., 1] + self._extra_weight * sums[..., 2]

    def _mean(self, sums: np.ndarray) -> np.ndarray:
        total = sums[..., 0] * (self._unit * max(1 + self._extra_weight, 1))
        return total / np.where(sums[..., 1], self._weight(sums), 1)


def score_packed(vectors: DataFrame, models: Sequence[PackedModel]) -> DataFrame:
    """Replace ``features`` with a ``prob_<i>`` score for each model of a single `PackedFit`, without a shuffle."""
    packing = models[0].packing
    edges = models[0].edges
    base_schema = vectors.drop("features").schema
    ensembles = [(model.trees, model.to_prob) for model in models]
    keep = base_schema.names
    prob_schema = StructType()
    for i in range(len(models)):
        prob_schema.add(f"prob_{i}", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (
            (batch.select(keep), packing.pack(batch, edges))
            for batch in filter(len, batches)
        )
        # Copy the passthrough columns, which would otherwise keep the feature buffer alive.
        for group in batched(
            ((pa.concat_batches([rows]), chunk) for rows, chunk in packed),
            BATCHES_PER_SCORING,
        ):
            patterns, blocks = packing.blocks([chunk for _, chunk in group])
            rows, blocks = pa.concat_batches([rows for rows, _ in group]), list(blocks)
            for name, (trees, to_prob) in zip(prob_schema.names, ensembles):
                margin, first_output = (
                    sum_tree_outputs(subset, patterns, blocks)
                    for subset in (trees, trees[:1])
                )
                rows = rows.append_column(
                    name, pa.array(to_prob(margin, first_output, len(trees)))
                )
            yield rows

    return vectors.select(*keep, *entry_columns(vectors)).mapInArrow(
        predict, StructType([*base_schema, *prob_schema])
    )


def _packed(
    packing: PackingLayout,
    edges: np.ndarray,
    keep: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk = {name: batch[name].to_numpy(zero_copy_only=False) for name in keep}
        if "key" in chunk:
            chunk["key"] = (chunk["key"] >> 32).astype(np.uint32)
        yield pa.record_batch(
            {"piece": [pickle.dumps(chunk | packing.pack(batch, edges))]}
        )


def _pack_partition(
    packing: PackingLayout, models: int, rows: Iterator[Row]
) -> Iterator[Patterns | Block]:
    """Yield a partition's patterns, followed by its blocks."""
    if chunks := [pickle.loads(row.piece) for row in rows]:
        patterns, blocks = packing.blocks(chunks)
        yield patterns
        for block in blocks:
            if "target" in block:
                targets, inverse = np.unique(block.pop("target"), return_inverse=True)
                block |= {"targets": targets, "target_of": downcast_unsigned(inverse)}
            yield block | {"margins": np.zeros((models, len(block["positive"])))}


def _apply_to_blocks(step: Callable, items: Iterable[Patterns | Block]) -> Iterable:
    _freeze_gc()
    items = list(items)
    return step(items[0], items[1:]) if items else ()


def _freeze_gc() -> None:
    """Exclude imported libraries from post-task garbage collection, which would take longer than a short pass."""
    if len(gc.get_objects()) > MAX_SWEPT_OBJECTS:
        gc.collect()
        gc.freeze()


def _update_margins(
    ensembles: Sequence[Sequence[Tree]], patterns: Patterns, blocks: list[Block]
) -> list[Patterns | Block]:
    for i, trees in enumerate(ensembles):
        for tree in trees:
            add_tree_outputs(
                tree, patterns, blocks, [block["margins"][i] for block in blocks]
            )
    return [patterns, *blocks]


def _summed(
    packing: PackingLayout,
    requests: Mapping[int, tuple],
    gradient: Callable,
    patterns: Patterns,
    blocks: list[Block],
) -> Iterator[tuple[tuple[int, int], Condensed]]:
    for i, (rules, node_ids, sampler) in requests.items():
        router = Router(rules, node_ids, patterns)
        parts = []
        for block in blocks:
            rows, node_idx = router.locate(block, sampler(block))
            target = block["targets"].take(block["target_of"].take(rows))
            margin = block["margins"][i].take(rows)
            positive = block["positive"].take(rows)
            parts.append(
                (
                    block,
                    rows,
                    node_idx,
                    pack_gradients_and_counts(
                        gradient(target, margin, positive), positive
                    ),
                )
            )
        for node, hist in zip(
            node_ids, packing.histograms(patterns, parts, len(node_ids))
        ):
            yield (i, node), packing.condensed(hist)


def _compute_gradients(
    loss: str | None,
    unit: float,
    extra_weight: float,
    target: np.ndarray,
    margin: np.ndarray,
    positive: np.ndarray,
) -> np.ndarray:
    """Return each row's weighted negative gradient, or its weighted target if ``loss`` is None.

    Values are quantised in steps of ``unit`` times the larger class weight.
    """
    residual = target
    if loss == "squared":
        residual = 2 * (target - margin)
    elif loss == "logistic":
        residual = 4 * target / (1 + np.exp(2 * target * margin))
    if extra_weight:
        residual = residual * (1 + extra_weight * positive)
    return np.rint(residual / (unit * max(1 + extra_weight, 1)))


def _subsample_mask(
    multiplier: np.uint32, share: float, block: Block
) -> np.ndarray | bool:
    """Return a mask of the rows sampled for a boosting round, or True if all rows are used."""
    return share == 1 or block["key"] * multiplier < int(share * 2**32)


def _compute_probabilities(
    loss: str,
    baseline: float,
    rate: float,
    margin: np.ndarray,
    first: np.ndarray,
    rounds: int,
) -> np.ndarray:
    """Convert margins to scores after ``rounds`` rounds, phasing in the ``first`` tree at the learning rate."""
    output = margin - first * (1 - rate) ** rounds
    return baseline + output if loss == "squared" else 1 / (1 + np.exp(-2 * output))
