"""Hamming-distance similarity join on 64-bit fingerprints using Golay-code blocking keys, with no false negatives.

A fingerprint is split into three segments of two halves each. If two fingerprints differ in at most four bits,
either one segment is identical and another differs in at most two bits, or all three differ, two of them in one
bit and the third in at most two. In both cases, some segment differs in at most two bits while two of the other
four halves match exactly. A blocking key therefore combines a nearby codeword index of one segment with two other
halves. Keys have at least 32 bits, and each fingerprint has at most 108 keys.

Fingerprints are shuffled on the halves only (18 rows each), and codeword indices are added after the shuffle. Each
task compares sorted rows that share a key, verifies the distance, and emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from convlift.llm import golay
from convlift.llm.frames import array_literal
from convlift.operators.joins import lookup
from convlift.runtime import get_shuffle_partitions
from convlift.sources.store import stored

# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Above this distance, all three segments could differ in more than two bits.
MAX_SUPPORTED_DISTANCE = 8
# Sample 1 in N fingerprints to detect hot keys. This only affects partitioning, never the result.
HOT_KEY_SAMPLE_FACTOR = 16


def key_layouts(max_distance: int) -> list[dict[str, int]]:
    """Return each blocking key's layout: the segment's ``shift`` and ``bits`` mask, and the ``exact`` match mask."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The bit distance must be from 0 to {MAX_SUPPORTED_DISTANCE}."
        )
    num_exact_halves = min(max(6 - max_distance, 0), 2)

    def get_half_masks(shift: int, width: int) -> tuple[int, int]:
        lower_mask = (1 << width // 2) - 1
        return lower_mask << shift, ((1 << width) - 1 - lower_mask) << shift

    layouts = []
    for shift, width in SEGMENTS:
        other_masks = [
            mask
            for segment in SEGMENTS
            if segment != (shift, width)
            for mask in get_half_masks(*segment)
        ]
        for selected_masks in combinations(other_masks, num_exact_halves):
            exact_mask = int.from_bytes(sum(selected_masks).to_bytes(8), signed=True)
            layouts.append(
                {"shift": shift, "bits": (1 << width) - 1, "exact": exact_mask}
            )
    return layouts


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 65_536
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance`` bits.

    Values in the ``fingerprint`` column must be distinct. If more than ``block_size`` of them share a key's
    exact-match bits, they are split into blocks, and each pair of blocks is compared in its own bucket (``cell``).
    """
    layouts = array_literal(
        key_layouts(max_distance),
        "array<struct<shift: int, bits: bigint, exact: bigint>>",
    )
    bucketed_df = fingerprints.select("fingerprint", inline(layouts)).selectExpr(
        "fingerprint",
        "int(shiftrightunsigned(fingerprint, shift) & bits) AS segment",
        "xxhash64(shift, exact, fingerprint & exact) AS cell",
    )
    # Set the partition count explicitly because AQE cannot account for the explode after the shuffle.
    partitioned_df = _split_hot_keys(bucketed_df, block_size).repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "cell"
    )
    indexed_df = partitioned_df.withColumn(
        "index", explode(golay.nearby_indices(col("segment")))
    )
    keyed_df = indexed_df.select(
        shiftleft("cell", golay.INDEX_BITS).bitwiseOR(col("index")).alias("key"),
        "fingerprint",
    )
    return keyed_df.sortWithinPartitions("key").mapInArrow(
        partial(_link_batches, max_distance), "left bigint, right bigint"
    )


def _split_hot_keys(bucketed_df: DataFrame, block_size: int) -> DataFrame:
    fingerprint_hash = xxhash64("fingerprint")
    sample_counts_df = (
        bucketed_df.filter(pmod(fingerprint_hash, lit(HOT_KEY_SAMPLE_FACTOR)) == 0)
        .groupBy("cell")
        .count()
    )
    num_blocks = ceil(col("count") * HOT_KEY_SAMPLE_FACTOR / block_size).cast("int")
    hot_keys_df = stored(
        sample_counts_df.select("cell", num_blocks.alias("blocks")).filter("blocks > 1")
    )
    joined_df = lookup(bucketed_df, hot_keys_df, ["cell"]).fillna(1, ["blocks"])
    replicated_df = joined_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    block_id = pmod(fingerprint_hash, col("blocks")).cast("int")
    salted_key = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    return replicated_df.select("fingerprint", "segment", salted_key.alias("cell"))


def _link_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each key group, buffering a batch's last key because it may continue in the next batch."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_key_start = np.searchsorted(keys, keys[-1])
        yield _build_spanning_forest(
            keys[:last_key_start], fingerprints[:last_key_start], max_distance
        )
        keys = keys[last_key_start:]
        fingerprints = fingerprints[last_key_start:]
    yield _build_spanning_forest(keys, fingerprints, max_distance)


def _build_spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs that share a key, and link each fingerprint to the smallest one in its component."""
    candidates = np.flatnonzero(keys[1:] == keys[:-1])
    offset = 1
    nodes = np.unique(fingerprints[np.concatenate([candidates, candidates + 1])])
    node_indices = np.searchsorted(nodes, fingerprints)
    roots = np.arange(len(nodes))
    while len(candidates):
        matches = candidates[
            np.bitwise_count(
                (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                    np.uint64
                )
            )
            <= max_distance
        ]
        roots = _union_roots(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
        candidates = candidates[candidates + offset < len(keys)]
        candidates = candidates[keys[candidates] == keys[candidates + offset]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"left": nodes[roots[non_roots]], "right": nodes[non_roots]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets under the smaller root, using vectorized union-find with path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
