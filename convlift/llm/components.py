"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random ranking and maps every node to the lowest-ranked node in its closed
neighbourhood. This removes a constant fraction of the nodes, even on a path graph, and fully contracted components
drop out. Iterations use aggregations and salted lookups, so no task collects all neighbours of a high-degree node.
Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from convlift.operators.joins import lookup
from convlift.sources.store import stored

EDGE_COLUMNS = ("left", "right")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``leader``, the deterministic representative of its component.

    ``input_edges`` has integer columns ``left`` and ``right``. Edge direction and duplicates are ignored.
    """
    edges = _deduplicate_edges(input_edges)
    mappings = []
    while not edges.isEmpty():
        neighbour_pairs = [
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src in EDGE_COLUMNS
            for dst in EDGE_COLUMNS
        ]
        representative = min_by("other", xxhash64(lit(len(mappings)), "other"))
        mapping_df = stored(
            edges.select(inline(array(*neighbour_pairs)))
            .groupBy("node")
            .agg(representative.alias("leader"))
        )
        mappings.append(mapping_df)
        edges = _deduplicate_edges(_relabel_nodes(edges, mapping_df, *EDGE_COLUMNS))

    components_df = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        components_df = stored(_relabel_nodes(mapping_df, components_df, "leader"))
    return components_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*EDGE_COLUMNS).alias("left"), greatest(*EDGE_COLUMNS).alias("right")
    )
    return stored(canonical_edges.filter(col("left") != col("right")).distinct())


def _relabel_nodes(df: DataFrame, mapping_df: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their representatives, leaving unmapped nodes unchanged."""
    relabelled_df = df
    for column in columns:
        joined_df = lookup(
            relabelled_df, mapping_df.toDF(column, "moved_to"), [column], keys_from=df
        )
        relabelled_df = joined_df.withColumn(column, coalesce("moved_to", column)).drop(
            "moved_to"
        )
    return relabelled_df
