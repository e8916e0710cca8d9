"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in SQL functions alone.

Rows take turns. Each starts at its key's point on a ring and walks clockwise to the first virtual node whose
shard still has room. All rows between two neighbouring nodes walk the same way, so the walk needs only each
arc's row count; a distributed running total then tells every row its turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from convlift.llm.frames import (
    array_literal,
    literal_frame,
    restore_input_columns,
    alias_input_columns,
)
from convlift.operators.joins import lookup
from convlift.operators.ordering import with_running_totals
from convlift.sources.store import stored

ASSIGNMENT_SCHEMA = "lap int, arc int, first_turn bigint, last_turn bigint, shard int, first_slot bigint"
# One task numbers the rows that share key and id. More of them than this are told apart first.
MAX_REPEATS_PER_TASK = 10_000


@dataclass(frozen=True)
class HashRing:
    """The virtual nodes of some shards. A node's place depends on its own shard only, so new shards move none.

    ``slack`` is the share by which a shard may exceed the mean load. At 0, row counts are at most one
    apart; more slack lets more rows stay with their nearest node when shards or rows are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs at least one shard and one virtual node, and no negative slack."
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The point and the shard of every virtual node, clockwise."""

        def point(shard: int, replica: int) -> int:
            return int.from_bytes(
                blake2b(f"{shard}:{replica}".encode(), digest_size=8).digest(),
                signed=True,
            )

        replicas = range(self.virtual_nodes)
        return sorted(
            (point(shard, replica), shard)
            for shard in range(self.shards)
            for replica in replicas
        )

    def capacities(self, rows: int) -> list[int]:
        """How many of so many rows each shard may hold."""
        if self.slack:
            return [ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]

    def arc_of(self, point: Column) -> Column:
        """The number of nodes before a point, found by binary search."""
        points = array_literal([node for node, _ in self.nodes], "array<bigint>")
        steps = lit(
            [2**power for power in reversed(range(len(self.nodes).bit_length()))]
        )

        def advance(passed: Column, step: Column) -> Column:
            return when(
                get(points, passed + step - 1) < point, passed + step
            ).otherwise(passed)

        return aggregate(steps, lit(0), advance)

    def admissions(
        self, arrivals: Sequence[tuple[int, int, int]]
    ) -> Iterator[tuple[int, ...]]:
        """Walk the rows of each ``(lap, arc, rows)`` clockwise, and yield which turns go where (`ADMISSIONS`)."""
        capacities = self.capacities(sum(rows for _, _, rows in arrivals))
        loads, turn = [0] * self.shards, 0
        for lap, arc, waiting in sorted(arrivals):
            node = arc
            while waiting:
                _, shard = self.nodes[node % len(self.nodes)]
                if admitted := min(waiting, capacities[shard] - loads[shard]):
                    yield lap, arc, turn, turn + admitted - 1, shard, loads[shard]
                    loads[shard] += admitted
                    turn = turn + admitted
                    waiting = waiting - admitted
                node += 1


def assign_shards(
    rows: DataFrame,
    ring: HashRing,
    *,
    key_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` in that shard, counted from 0 without gaps.

    Rows with equal keys form a group. Groups take the first lap, while the shards still have room, so a
    group stays in one shard unless that shard fills up in its midst; the rest of it then goes on clockwise.
    A group of any size is counted and numbered by many tasks, and the rows are shuffled once.

    Null is a key and an id like any other. Rows that repeat both get turns of their own, in no set order,
    however many they are. An empty table gives an empty result.
    """
    placed = alias_input_columns(
        rows, point=xxhash64(key_column), ticket=xxhash64(id_column)
    )
    entries = _count_entries(placed)
    crowded = entries.filter(col("repeats") > MAX_REPEATS_PER_TASK)
    if not crowded.isEmpty():
        placed = _with_unique_tiebreakers(placed, stored(crowded))
        entries = _count_entries(placed)
    queue = _rank_entries(entries, ring)
    # The ring bounds both the counts collected and the admissions broadcast: two per arc, and one per shard.
    arrivals = queue.groupBy("lap", "arc").agg(F.sum("repeats")).collect()
    admissions = broadcast(
        literal_frame(rows.sparkSession, ring.admissions(arrivals), ASSIGNMENT_SCHEMA)
    )

    repeat = row_number().over(Window.partitionBy("point", "ticket").orderBy("ticket"))
    queued = placed.withColumn("repeat", repeat).join(queue, ["point", "ticket"])
    turn = col("turns_taken") - col("repeat")
    admitted = queued.join(admissions, ["lap", "arc"]).filter(
        turn.between(col("first_turn"), col("last_turn"))
    )
    return restore_input_columns(
        admitted, rows, "shard", slot=col("first_slot") + turn - col("first_turn")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet folder per shard. Many tasks share a shard; its parts in name order follow the slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _count_entries(placed: DataFrame) -> DataFrame:
    """Each distinct ``point`` and ``ticket`` with its number of ``repeats``."""
    return stored(placed.groupBy("point", "ticket").agg(count("*").alias("repeats")))


def _with_unique_tiebreakers(placed: DataFrame, crowded: DataFrame) -> DataFrame:
    """Give each row of some entries a new ticket. Those rows are stored, so that every later read agrees."""
    numbered = placed.withColumn("row", monotonically_increasing_id())
    marked = lookup(
        numbered, crowded, ["point", "ticket"], keys_from=placed, deal_by=["row"]
    )
    renamed = marked.filter("repeats IS NOT NULL").withColumn(
        "ticket", xxhash64("ticket", "row")
    )
    return (
        marked.filter("repeats IS NULL")
        .select(*placed.columns)
        .union(stored(renamed.select(*placed.columns)))
    )


def _rank_entries(entries: DataFrame, ring: HashRing) -> DataFrame:
    """Each entry with its lap, its arc, and the turns taken up to and including it."""
    groups = stored(
        entries.groupBy("point")
        .agg(F.sum("repeats").alias("members"))
        .filter("members > 1")
    )
    laps = lookup(entries, groups, ["point"]).withColumn(
        "lap", isnull("members").cast("int")
    )
    ordered = laps.select(struct("lap", "point", "ticket").alias("entry"), "repeats")
    counted = with_running_totals(ordered, "entry", {"turns_taken": "repeats"})
    return counted.select(
        "entry.*",
        ring.arc_of(col("entry.point")).alias("arc"),
        "repeats",
        "turns_taken",
    )
