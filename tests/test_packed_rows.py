"""Test block packing, tree routing and histograms against direct computations on the binned rows."""

import numpy as np
import pyarrow as pa
import pytest

from convlift.models import histograms
from convlift.models.histograms import (
    MAX_BINS,
    PackingLayout,
    compute_bin_edges,
    pack_gradients_and_counts,
)
from convlift.models.routing import Router, sum_tree_outputs

NUM_ROWS = 6000


def to_record_batch(matrix):
    return pa.record_batch(
        {
            "indices": pa.array([[]] * len(matrix), pa.list_(pa.int32())),
            "values": list(matrix),
        }
    )


def packed(matrix):
    edges = [compute_bin_edges(column, np.ones(len(column))) for column in matrix.T]
    layout = PackingLayout(edges, to_record_batch(matrix))
    padded_edges = np.array(
        [
            np.append(feature_edges, [np.inf] * (MAX_BINS - 1 - len(feature_edges)))
            for feature_edges in edges
        ]
    )
    patterns, blocks = layout.blocks(
        [
            layout.pack(to_record_batch(chunk), padded_edges)
            for chunk in np.array_split(matrix, 7)
        ]
    )
    bin_indices = np.column_stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, matrix.T)
        ]
    )
    return layout, patterns, list(blocks), bin_indices


def test_correlated_features_pack_into_one_code_per_row():
    rng = np.random.default_rng(0)
    matrix = np.hstack(
        [rng.random((200, 20))[rng.integers(200, size=NUM_ROWS)] for _ in range(2)]
    )
    _, _, (block,), _ = packed(matrix)
    assert [codes.nbytes for codes in block["codes"]] == [NUM_ROWS, NUM_ROWS]


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_routing_and_histograms_are_exact_for_dense_and_sparse_features(
    depth, monkeypatch
):
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 2000)
    rng = np.random.default_rng(depth)
    sparse_features = rng.integers(-2, 3, (NUM_ROWS, 4)) * (
        rng.random((NUM_ROWS, 1)) < 0.018
    )
    matrix = np.hstack(
        [
            rng.random((NUM_ROWS, 3)),
            rng.integers(2, size=(NUM_ROWS, 3)),
            sparse_features,
        ]
    )
    layout, patterns, blocks, bin_indices = packed(matrix)
    rules, node_by_row = {}, np.zeros(NUM_ROWS, int)
    for node in range(2**depth - 1):
        feature = int(rng.integers(10))
        split_bin = int(rng.integers(layout.bins[feature] - 1))
        rules[node] = layout.rule(feature, split_bin, 2 * node + 1)
        node_by_row = np.where(
            node_by_row == node,
            2 * node + 1 + (bin_indices[:, feature] > split_bin),
            node_by_row,
        )
    leaves = {node: float(node) for node in range(len(rules), 2 * len(rules) + 1)}
    np.testing.assert_array_equal(
        sum_tree_outputs([(rules, leaves)], patterns, blocks), node_by_row
    )

    row_stats = np.column_stack(
        [
            rng.integers(-(2**30), 2**30, NUM_ROWS),
            np.ones(NUM_ROWS, int),
            rng.random(NUM_ROWS) < 0.3,
        ]
    )
    target_nodes = list(leaves)[::2]
    histogram_inputs = []
    row_offset = 0
    for block in blocks:
        row_indices, node_indices = Router(rules, target_nodes, patterns).locate(block)
        histogram_inputs.append(
            (
                block,
                row_indices,
                node_indices,
                pack_gradients_and_counts(
                    row_stats[row_offset + row_indices, 0],
                    row_stats[row_offset + row_indices, 2],
                ),
            )
        )
        row_offset += len(block["codes"][0])
    for node, histogram in zip(
        target_nodes,
        layout.histograms(patterns, histogram_inputs, len(target_nodes)),
        strict=True,
    ):
        expected = np.zeros_like(histogram)
        np.add.at(
            expected,
            layout.first_slot + bin_indices[node_by_row == node],
            row_stats[node_by_row == node, None],
        )
        np.testing.assert_array_equal(histogram, expected)


def test_small_node_histograms_compress_and_merge_losslessly():
    rng = np.random.default_rng(0)
    sparse_features = rng.integers(-1, 2, (NUM_ROWS, 300)) * (
        rng.random((NUM_ROWS, 300)) < 0.01
    )
    layout, patterns, (block,), _ = packed(
        np.hstack([sparse_features, rng.random((NUM_ROWS, 2)) - 0.5])
    )

    def build_histogram(row_indices):
        histogram_input = (
            block,
            row_indices,
            np.zeros(len(row_indices), int),
            pack_gradients_and_counts(
                row_indices * 2**20 - 2**24, row_indices % 3 == 0
            ),
        )
        return layout.histograms(patterns, [histogram_input], 1)[0]

    full_histogram = build_histogram(np.arange(40))
    first_half, empty, second_half = (
        layout.condensed(build_histogram(row_indices))
        for row_indices in np.split(np.arange(40), [20, 20])
    )
    assert sum(array.nbytes for array in first_half) < full_histogram.nbytes / 10
    np.testing.assert_array_equal(
        layout.expanded(first_half, empty, second_half), full_histogram
    )
    np.testing.assert_array_equal(
        layout.expanded(layout.merged(layout.merged(first_half, empty), second_half)),
        full_histogram,
    )
