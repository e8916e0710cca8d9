"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch writes to its own directory, named by batch id. A batch replayed after a restart overwrites
that directory and reads only the output of earlier batches, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from convlift.operators.joins import semi_join
from convlift.runtime import create_small_dataframe
from convlift.sources.store import Store

BATCHES_PER_SNAPSHOT = 16


class AppendTable:
    """An append-only table written one micro-batch at a time."""

    def __init__(self, store: Store, name: str, schema: str):
        self.store = store
        self.name = f"tables/{name}"
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, batch_id bigint"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame backed by the written files."""
        batch_df = df.selectExpr(
            *(f"`{column}`" for column in self.columns), f"{batch_id}L AS batch_id"
        )
        return self._write_batch(batch_df, batch_id).select(*self.columns)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self._scan(
            [self._batch(batch_id) for batch_id in range(self._finished_batches())]
        ).drop("batch_id")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.store.write_table(self._batch(batch_id), batch_df)

    def _batch(self, batch_id: int) -> str:
        return f"{self.name}/batches/{batch_id:010d}"

    def _finished_batches(self) -> int:
        """Count the committed batches. Batches run sequentially, so only the last can be incomplete."""
        num_started = len(self.store.children(f"{self.name}/batches"))
        return (
            num_started - 1
            if num_started and not self.store.is_finished(self._batch(num_started - 1))
            else num_started
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.store.spark, [], self._stored_schema)
        return self.store.spark.read.schema(self._stored_schema).parquet(
            *map(self.store.path, paths)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, into which each micro-batch upserts rows.

    A batch writes only its changed rows, and reads return the latest version of each key. The table is
    partitioned by ``section``, an integer expression over columns that upserts never change, such as a day or a
    hash bucket. Reads scan only the requested partitions. Every ``snapshot_every`` batches, each changed partition
    is compacted into a snapshot. Each partition alternates between two snapshot directories, so the last complete
    snapshot stays intact while the next is written.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
        section: Column | None = None,
    ):
        super().__init__(store, name, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.section = section

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the changed rows of one micro-batch, which must have one row per key."""
        if batch_id and batch_id % self.snapshot_every == 0:
            self._merge_changed_sections(batch_id)
        return super().write(df, batch_id)

    def read(
        self,
        *,
        before: int | None = None,
        matching: DataFrame | None = None,
        sections: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, optionally pruned to ``sections``.

        ``matching`` filters rows with a semi-join, and must use only columns that upserts never change.
        The filter is applied before the latest versions are resolved.
        """
        partition_paths = self._folders(
            self._finished_batches() if before is None else before
        )
        selected_paths = {
            section: paths
            for section, paths in partition_paths.items()
            if sections is None or section in sections
        }
        return self._newest(selected_paths, matching)

    def _newest(
        self,
        partition_paths: Mapping[int, list[str]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        versions = self._scan(
            [path for paths in partition_paths.values() for path in paths]
        )
        if matching is not None:
            versions = semi_join(versions, matching)
        if any(len(paths) > 1 for paths in partition_paths.values()):
            latest_values = [
                max_by(column, "batch_id").alias(column)
                for column in self.columns
                if column not in self.keys
            ]
            versions = versions.groupBy(*self.keys).agg(*latest_values)
        return versions.select(*self.columns)

    def _folders(self, num_batches: int) -> dict[int, list[str]]:
        """Return each partition's paths after ``num_batches`` batches: its base at the last compaction, then deltas."""
        num_compacted = (
            max(num_batches - 1, 0) // self.snapshot_every * self.snapshot_every
        )
        index = (
            self.store.read_json(self._index(num_compacted)) if num_compacted else {}
        )
        partition_paths = {int(section): [path] for section, path in index.items()}
        for batch_dir in map(self._batch, range(num_compacted, num_batches)):
            for child in self.store.children(batch_dir):
                if child.startswith("section="):
                    partition_paths.setdefault(
                        int(child.removeprefix("section=")), []
                    ).append(f"{batch_dir}/{child}")
        return partition_paths

    def _merge_changed_sections(self, num_batches: int) -> None:
        partition_paths = self._folders(num_batches)
        snapshot_dir = f"{self.name}/snapshots"
        changed_partitions = {
            section: paths
            for section, paths in partition_paths.items()
            if len(paths) > 1
        }
        second_slot_partitions = [
            section
            for section, paths in changed_partitions.items()
            if paths[0].startswith(f"{snapshot_dir}/turn=0")
        ]
        compacted_df = self._in_sections(
            self._newest(changed_partitions).selectExpr(
                "*", f"{num_batches - 1}L AS batch_id"
            )
        )
        writer = compacted_df.withColumn(
            "turn", col("section").isin(second_slot_partitions).cast("int")
        ).write.mode("overwrite")
        writer = writer.partitionBy("turn", "section").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.store.path(snapshot_dir))
        index = {section: paths[0] for section, paths in partition_paths.items()}
        index |= {
            section: f"{snapshot_dir}/turn={int(section in second_slot_partitions)}/section={section}"
            for section in changed_partitions
        }
        self.store.write_json(self._index(num_batches), index)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.store.write_table(
            self._batch(batch_id), self._in_sections(batch_df), ["section"]
        )

    def _in_sections(self, df: DataFrame) -> DataFrame:
        if self.section is None:
            return df.withColumn("section", lit(0))
        return df.withColumn("section", self.section.cast("int")).hint(
            "rebalance", "section"
        )

    def _index(self, num_compacted: int) -> str:
        return f"{self.name}/indexes/{num_compacted // self.snapshot_every % 2}"
