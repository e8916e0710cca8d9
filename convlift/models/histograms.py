"""Compact row blocks of binned features, and the gradient histograms that each task computes over them.

Common features are packed into shared bytes as mixed-radix digits. Correlated features, such as those of one creative,
form a group. Each task dictionary-encodes the distinct byte patterns of each group, so a row stores only its pattern
index, in ``codes``. A pass therefore costs one addition per row and group, regardless of the number of features.

Rare features are stored sparsely, only where they fall outside the zero bin: ``rows`` holds those row indices sorted
by slot, and ``starts`` holds each slot's offset into it. A slot is one bin of one feature.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32
# Sparse storage is cheaper than byte packing for features that are nonzero in less than this fraction of rows.
RARE_SHARE = 0.02
# Row and positive counts share one accumulator: every row adds 1, and a positive row also adds this value.
POSITIVE_TALLY = 2**26
BLOCK_ROWS = 55_000
# Minimum average number of sample rows per pattern required to add another feature to a group.
ROWS_PER_RELATED_PATTERN = 2
ROWS_PER_UNRELATED_PATTERN = 8

Block = dict[str, np.ndarray | list[np.ndarray]]
# For each byte, its value in every pattern of its group.
Patterns = list[np.ndarray]
# A compressed histogram: a bitmap with one bit per slot, and the sums of the slots whose bit is set.
Condensed = tuple[np.ndarray, np.ndarray]
# A split rule: (child if the condition is false, child if true, feature group or None if rare, condition).
Rule = tuple[int, int, int | None, tuple[int, ...]]


def unpack_folded_columns(vectors: pa.RecordBatch) -> list[np.ndarray]:
    """Unpack folded vectors into one array per feature, ordered by feature index."""
    columns = {}
    for field, column in zip(vectors.column_names, vectors.columns):
        encoding, *indexes = field.split("_")
        if encoding == "value":
            columns[int(indexes[0])] = column.to_numpy()
        elif encoding == "flags":
            by_byte = (
                column.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T.copy()
            )
            columns |= {
                int(index): by_byte[bit // 8] >> bit % 8 & 1
                for bit, index in enumerate(indexes)
            }
    return [columns[index] for index in range(len(columns))]


def to_coo_entries(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries as COO arrays (rows, features, values). Dense vectors have empty ``indices``."""
    if "indices" not in vectors.column_names:
        matrix = np.column_stack(unpack_folded_columns(vectors)).astype(float)
        return *np.indices(matrix.shape).reshape(2, -1), matrix.ravel()
    indices = vectors["indices"]
    values = vectors["values"]
    sizes = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    features = np.arange(len(rows)) - np.repeat(sizes.cumsum() - sizes, sizes)
    features[np.repeat(indices.value_lengths().to_numpy() > 0, sizes)] = (
        indices.flatten().to_numpy()
    )
    return rows, features, values.flatten().to_numpy()


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or only those at weighted quantiles if there are too many."""
    distinct, inverse = np.unique(values, return_inverse=True)
    cuts = np.arange(1, min(len(distinct), MAX_BINS))
    if len(distinct) > MAX_BINS:
        mass = np.bincount(inverse, weights)
        nearest = np.searchsorted(
            mass.cumsum() - mass / 2, cuts * mass.sum() / MAX_BINS, "right"
        )
        cuts = cuts + np.maximum.accumulate(np.maximum(nearest - cuts, 0))
        cuts = cuts[cuts < len(distinct)]
    return (distinct[cuts - 1] + distinct[cuts]) / 2


def group_correlated_columns(binned: np.ndarray) -> list[list[int]]:
    """Group the columns of a shuffled sample so that each group has few distinct patterns. Affects performance only.

    Greedily adds the column that differs least often, relative to chance, between rows with the same group pattern.
    """
    num_rows = len(binned)
    remaining = list(range(binned.shape[1]))
    groups = []
    base_diff_rate = ((binned[1:] != binned[:-1]).sum(axis=0) + 1) / num_rows
    while remaining:
        groups.append([remaining.pop(base_diff_rate[remaining].argmax())])
        codes = binned[:, groups[-1][0]].astype(np.intp)
        while remaining:
            order = np.argsort(codes, kind="stable")
            matches = np.flatnonzero(np.diff(codes[order]) == 0)[::3]
            diff_rate = (binned[order[matches]] != binned[order[matches + 1]]).sum(
                axis=0
            ) / max(len(matches), 1)
            diff_ratio = (diff_rate / base_diff_rate)[remaining]
            best = diff_ratio.argmin()
            distinct, codes = np.unique(
                codes * MAX_BINS + binned[:, remaining[best]], return_inverse=True
            )
            min_rows = (
                ROWS_PER_RELATED_PATTERN
                if diff_ratio[best] < 0.5
                else ROWS_PER_UNRELATED_PATTERN
            )
            if len(distinct) * min_rows > num_rows:
                break
            groups[-1].append(remaining.pop(best))
    return groups


class PackingLayout:
    """Storage layout of the features in a block, derived from their bin edges and a shuffled sample of vectors."""

    def __init__(self, edges: Sequence[np.ndarray], sample: pa.RecordBatch):
        _, features, values = to_coo_entries(sample)
        densities = np.bincount(features[values != 0], minlength=len(edges)) / len(
            sample
        )
        self.bins = np.array(
            [len(feature_edges) + 1 for feature_edges in edges], np.int32
        )
        self.first_slot = self.bins.cumsum(dtype=np.int32) - self.bins
        self.zero_bin = np.array(
            [np.searchsorted(feature_edges, 0.0) for feature_edges in edges], np.uint8
        )
        self.is_common = (self.bins > 1) & (densities >= RARE_SHARE)
        common = np.flatnonzero(self.is_common)
        binned = np.empty((len(sample), len(common)), np.uint8)
        for i, column in enumerate(self._parted(sample)[0]):
            binned[:, i] = np.searchsorted(edges[common[i]], column)
        # The (group, byte, stride) of each common feature, and the byte range of each group.
        self.digits: dict[int, tuple[int, int, int]] = {}
        self.groups: list[range] = []
        self.byte_sizes: list[int] = []
        for group, members in enumerate(group_correlated_columns(binned) or [[]]):
            offset, sizes = len(self.byte_sizes), [1]
            for feature in sorted(
                common[members].tolist(), key=lambda feature: -self.bins[feature]
            ):
                if min(sizes) * self.bins[feature] > 256:
                    sizes.append(1)
                byte = sizes.index(min(sizes))
                self.digits[feature] = group, offset + byte, sizes[byte]
                sizes[byte] *= int(self.bins[feature])
            self.groups.append(range(offset, offset + len(sizes)))
            self.byte_sizes += sizes

    def pack(self, vectors: pa.RecordBatch, edges: np.ndarray) -> Block:
        """Bin and pack vectors into a chunk for `blocks`. ``edges`` has one row per feature, padded with infinity."""
        columns, rows, features, values = self._parted(vectors)
        packed = np.zeros((len(self.byte_sizes), len(vectors)), np.uint8)
        for (feature, (_, byte, stride)), column in zip(
            sorted(self.digits.items()), columns
        ):
            above_edge = column > edges[feature, : self.bins[feature] - 1, None]
            packed[byte] += above_edge.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            ) * np.uint8(stride)
        bins = (values > edges[features, 0]).astype(np.intp)
        non_binary = np.flatnonzero(self.bins[features] > 2)
        bins[non_binary] = (values[non_binary, None] > edges[features[non_binary]]).sum(
            axis=1
        )
        nonzero = bins != self.zero_bin[features]
        slots = self.first_slot[features] + bins
        return {
            "bytes": packed,
            "rows": rows[nonzero].astype(np.int32),
            "slots": slots[nonzero].astype(np.int32),
        }

    def blocks(self, chunks: Sequence[Block]) -> tuple[Patterns, Iterator[Block]]:
        """Return the chunks' patterns, and the chunks concatenated in order into blocks, preserving extra columns."""
        patterns, codes = [], []
        for group in self.groups:
            by_row = np.ascontiguousarray(
                np.hstack(
                    [chunk["bytes"][group.start : group.stop] for chunk in chunks]
                ).T
            )
            encoded = pa.Array.from_buffers(
                pa.binary(len(group)), len(by_row), [None, pa.py_buffer(by_row)]
            )
            encoded = encoded.dictionary_encode()
            distinct = np.frombuffer(
                encoded.dictionary.buffers()[1],
                np.uint8,
                len(encoded.dictionary) * len(group),
            )
            patterns += list(distinct.reshape(-1, len(group)).T.copy())
            codes.append(downcast_unsigned(encoded.indices.to_numpy()))
        offsets = np.cumsum([0] + [chunk["bytes"].shape[1] for chunk in chunks])
        runs = groupby(range(len(chunks)), lambda i: offsets[i] // BLOCK_ROWS)

        def build_block(run: list[int]) -> Block:
            names = chunks[0].keys() - {"bytes", "rows"}
            block = {
                name: np.concatenate([chunks[i][name] for i in run]) for name in names
            }
            rows = np.concatenate(
                [chunks[i]["rows"] + (offsets[i] - offsets[run[0]]) for i in run]
            )
            slots = block.pop("slots")
            return block | {
                "codes": [
                    group_codes[offsets[run[0]] : offsets[run[-1] + 1]]
                    for group_codes in codes
                ],
                "rows": downcast_unsigned(rows[np.argsort(slots, kind="stable")]),
                "starts": downcast_unsigned(
                    np.bincount(slots + 1, minlength=self.bins.sum() + 1).cumsum()
                ),
            }

        return patterns, (build_block(list(run)) for _, run in runs)

    def rule(self, feature: int, last_bin: int, left: int) -> Rule:
        """Build the rule that routes bins up to and including ``last_bin`` to ``left``, the rest to ``left + 1``."""
        offset = int(self.first_slot[feature])
        bins = int(self.bins[feature])
        if feature in self.digits:
            group, byte, stride = self.digits[feature]
            return left, left + 1, group, (byte, stride, bins, last_bin)
        if self.zero_bin[feature] <= last_bin:
            return left, left + 1, None, (offset + last_bin + 1, offset + bins)
        return left + 1, left, None, (offset, offset + last_bin + 1)

    def histograms(
        self, patterns: Patterns, parts: Sequence[tuple], num_nodes: int
    ) -> np.ndarray:
        """Compute the gradient sum, row count and positive count per node and slot.

        Each part holds a block, row indices, each row's node index, and the rows' `pack_gradients_and_counts` output.
        """
        width = int(self.bins.sum())
        num_rows = sum(len(rows) for _, rows, _, _ in parts)
        by_slot = _summed(
            (_sparse_cells(*p) for p in parts if len(p[0]["rows"])), num_nodes, width
        )
        by_byte = []
        for group, byte_range in enumerate(self.groups):
            cells = [
                (node_idx, block["codes"][group].take(rows), stats)
                for block, rows, node_idx, stats in parts
            ]
            if num_nodes * len(patterns[byte_range[0]]) <= num_rows * len(byte_range):
                by_pattern = _summed(cells, num_nodes, len(patterns[byte_range[0]]))
                nonempty = np.nonzero(by_pattern.imag > 0)
                cells = [(*nonempty, by_pattern[nonempty])]
            for byte in byte_range:
                decoded = (
                    (node_idx, patterns[byte].take(codes), stats)
                    for node_idx, codes, stats in cells
                )
                by_byte.append(
                    _summed(decoded, num_nodes, self.byte_sizes[byte]).T.copy()
                )
        for feature, (_, byte, stride) in self.digits.items():
            offset = self.first_slot[feature]
            bins = self.bins[feature]
            by_slot[:, offset : offset + bins] = (
                by_byte[byte].reshape(-1, bins, stride, num_nodes).sum(axis=(0, 2)).T
            )
        missing = by_byte[0].sum(axis=0)[:, None] - np.add.reduceat(
            by_slot, self.first_slot, axis=1
        )
        by_slot[:, self.first_slot + self.zero_bin] += missing
        counts = by_slot.imag.astype(np.int64)
        return np.stack(
            [
                by_slot.real.astype(np.int64),
                counts & (POSITIVE_TALLY - 1),
                counts // POSITIVE_TALLY,
            ],
            -1,
        )

    def condensed(self, histogram: np.ndarray) -> Condensed:
        """Compress a node's histogram by dropping empty slots and the zero bins, which its total determines."""
        stored = histogram[:, 1] > 0
        stored[(self.first_slot + self.zero_bin)[1:]] = False
        return np.packbits(stored), histogram.compress(stored, axis=0)

    def merged(self, *parts: Condensed) -> Condensed:
        """Sum `condensed` histograms into one compressed histogram."""
        return self.condensed(self._scattered(parts))

    def expanded(self, *parts: Condensed) -> np.ndarray:
        """Sum `condensed` histograms into a dense histogram, restoring the zero bins."""
        histogram = self._scattered(parts)
        feature_totals = np.add.reduceat(histogram, self.first_slot)
        histogram[self.first_slot + self.zero_bin] += feature_totals[0] - feature_totals
        return histogram

    def _scattered(self, parts: Sequence[Condensed]) -> np.ndarray:
        slots = np.concatenate(
            [np.flatnonzero(np.unpackbits(bitmap).view(bool)) for bitmap, _ in parts]
        )
        sums = np.zeros((3, self.bins.sum()), np.int64)
        for acc, stats in zip(sums, np.concatenate([stats for _, stats in parts]).T):
            np.add.at(acc, slots, stats)
        return sums.T

    def _parted(
        self, vectors: pa.RecordBatch
    ) -> tuple[Sequence[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Split vectors into dense columns for common features and (rows, features, values) arrays for the rest."""
        common = np.flatnonzero(self.is_common)
        rare = np.flatnonzero((self.bins > 1) & ~self.is_common)
        if "indices" not in vectors.column_names:
            columns = unpack_folded_columns(vectors)
            rare_values = np.array([columns[feature] for feature in rare]).reshape(
                len(rare), len(vectors)
            )
            rare_idx, rows = np.nonzero(rare_values)
            return (
                [columns[feature] for feature in common],
                rows,
                rare[rare_idx],
                rare_values[rare_idx, rows],
            )
        if len(values := vectors["values"].flatten()) == len(vectors) * len(self.bins):
            matrix = values.to_numpy().reshape(len(vectors), -1)
            rows, rare_idx = np.nonzero(matrix[:, rare])
            return matrix.T[common], rows, rare[rare_idx], matrix[rows, rare[rare_idx]]
        rows, features, values = to_coo_entries(vectors)
        columns, is_common = (
            np.zeros((len(common), len(vectors))),
            self.is_common[features],
        )
        columns[np.searchsorted(common, features[is_common]), rows[is_common]] = values[
            is_common
        ]
        return columns, rows[~is_common], features[~is_common], values[~is_common]


def pack_gradients_and_counts(
    gradients: np.ndarray, positive: np.ndarray
) -> np.ndarray:
    """Pack integer gradients (real part) and counts (imaginary part) into complex numbers to sum both in one pass."""
    stats = gradients.astype(complex)
    stats.imag = 1.0 + positive * float(POSITIVE_TALLY)
    return stats


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sparse_cells(
    block: Block, rows: np.ndarray, node_idx: np.ndarray, stats: np.ndarray
) -> tuple:
    """Return the node index, slot and packed statistics of each sparse entry in the given rows."""
    row_positions = np.full(len(block["codes"][0]), -1)
    row_positions[rows] = np.arange(len(rows))
    entries = np.flatnonzero((row_positions >= 0).take(block["rows"]))
    positions = row_positions.take(block["rows"].take(entries))
    sizes = np.diff(entries.searchsorted(block["starts"]))
    return (
        node_idx.take(positions),
        np.arange(len(sizes)).repeat(sizes),
        stats.take(positions),
    )


def _summed(cells: Iterable[tuple], num_nodes: int, width: int) -> np.ndarray:
    sums = np.zeros(num_nodes * width, complex)
    for node_idx, columns, stats in cells:
        np.add.at(sums, node_idx * width + columns if num_nodes > 1 else columns, stats)
    return sums.reshape(num_nodes, width)
