"""Routes packed rows to tree nodes with one lookup per feature group, regardless of tree depth.

Each requested node is assigned a bit. Each pattern of a group maps to a bitmask of the nodes whose path it satisfies,
and ANDing the masks of a row's patterns identifies its node. A split on a rare feature touches only the rows that
have a sparse entry for it.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

from convlift.models.histograms import Block, Patterns, Rule

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODES_PER_MASK = 64

# The rule of each internal node and the output of each leaf. The root is node 0, and children follow their parents.
Tree = tuple[dict[int, Rule], dict[int, float]]


class Router:
    """Routes rows of blocks that share ``patterns`` to the ``wanted`` nodes, none of which may descend from another."""

    def __init__(
        self, rules: Mapping[int, Rule], wanted: Sequence[int], patterns: Patterns
    ):
        parents = {child: node for node, rule in rules.items() for child in rule[:2]}
        self._lookups = {
            offset: _lookups(
                rules, parents, wanted[offset : offset + NODES_PER_MASK], patterns
            )
            for offset in range(0, len(wanted), NODES_PER_MASK)
        }

    def locate(
        self, block: Block, row_filter: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that pass ``row_filter`` and reach a requested node, and that node's index in ``wanted``."""
        rows, node_idx = [], []
        for offset, mask in self._masks(block):
            rows.append(
                np.flatnonzero(
                    mask != 0 if row_filter is True else (mask != 0) & row_filter
                )
            )
            node_idx.append(np.bitwise_count(mask.take(rows[-1]) - 1) + np.intp(offset))
        return (
            (rows[0], node_idx[0])
            if len(rows) == 1
            else (np.concatenate(rows), np.concatenate(node_idx))
        )

    def add(self, block: Block, outputs: np.ndarray, totals: np.ndarray) -> None:
        """Add the output of the requested node that each row reaches to ``totals``, in place."""
        for offset, mask in self._masks(block):
            padded_outputs = np.append(
                outputs[offset : offset + NODES_PER_MASK], np.zeros(NODES_PER_MASK)
            )
            totals += padded_outputs.take(np.bitwise_count(mask - 1))

    def _masks(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for offset, (default_mask, sparse_splits, tables) in self._lookups.items():
            mask = np.full(len(block["codes"][0]), default_mask)
            matched = []
            for low, high, prereq, set_bits, _ in sparse_splits:
                rows = block["rows"][
                    block["starts"][low] : block["starts"][high]
                ].astype(np.intp)
                matched.append(
                    rows
                    if prereq is None
                    else np.intersect1d(rows, matched[prereq], assume_unique=True)
                )
                mask[matched[-1]] |= set_bits
            for rows, (*_, keep_bits) in zip(matched, sparse_splits):
                mask[rows] &= keep_bits
            for group, table in tables.items():
                mask &= table.take(block["codes"][group])
            yield offset, mask


def add_tree_outputs(
    tree: Tree,
    patterns: Patterns,
    blocks: Sequence[Block],
    totals: Sequence[np.ndarray],
) -> None:
    """Add the tree's output for each row to the corresponding block's totals, in place."""
    rules, leaves = tree
    router = Router(rules, list(leaves), patterns)
    outputs = np.array(list(leaves.values()))
    for block, block_totals in zip(blocks, totals):
        router.add(block, outputs, block_totals)


def sum_tree_outputs(
    trees: Sequence[Tree], patterns: Patterns, blocks: Sequence[Block]
) -> np.ndarray:
    """Return the sum of the trees' outputs for each row in ``blocks``."""
    totals = [np.zeros(len(block["codes"][0])) for block in blocks]
    for tree in trees:
        add_tree_outputs(tree, patterns, blocks, totals)
    return np.concatenate(totals)


def _lookups(
    rules: Mapping[int, Rule],
    parents: Mapping[int, int],
    wanted: Sequence[int],
    patterns: Patterns,
):
    """Build the mask for rows with no sparse entries, the mask updates per sparse split, and the mask per pattern."""
    dtype = np.min_scalar_type(2 ** len(wanted) - 1).type
    subtree = Counter()
    default_masks = Counter()
    for bit, node in enumerate(wanted):
        default_masks[node] = 1 << bit
        while node is not None:
            subtree[node] |= 1 << bit
            node = parents.get(node)
    internal_nodes = sorted(subtree.keys() - set(wanted))
    for node in reversed(internal_nodes):
        if_false, if_true, group, _ = rules[node]
        default_masks[node] = default_masks[if_false] | (
            0 if group is None else default_masks[if_true]
        )

    # ``prereqs`` maps each node to the index of the nearest ancestor sparse split that its rows must match.
    sparse_splits, tables, prereqs = [], {}, {0: None}
    for node in internal_nodes:
        if_false, if_true, group, condition = rules[node]
        prereqs[if_false], prereqs[if_true] = prereqs[node], (
            len(sparse_splits) if group is None else prereqs[node]
        )
        if group is None:
            sparse_splits.append(
                (
                    *condition,
                    prereqs[node],
                    dtype(default_masks[if_true]),
                    ~dtype(subtree[if_false]),
                )
            )
        else:
            byte, stride, bins, last = condition
            keep = np.where(
                np.arange(256) // stride % bins > last,
                ~dtype(subtree[if_false]),
                ~dtype(subtree[if_true]),
            )
            tables[group] = keep.take(patterns[byte]) & tables.get(group, ~dtype(0))
    return dtype(default_masks[0]), sparse_splits, tables
