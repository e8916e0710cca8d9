"""Storage for job outputs: stages, tables, models, exports and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from convlift.runtime import get_shared_dir

log = logging.getLogger(__name__)

# Feature rows take up to a kilobyte each as text, so exports above this row count are gzip-compressed.
MAX_UNCOMPRESSED_ROWS = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


class Store:
    """Named outputs under a root directory, on any file system that Spark can write to.

    An output is finished once Spark has committed its ``_SUCCESS`` marker, so partial output from an
    interrupted job is never reused. Writing to an existing name overwrites only that output.

    If no root is given, the store creates a temporary directory under the session's shared directory,
    which is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_scratch = root is None
        self.root = (
            f"{get_shared_dir(spark)}/convlift-{uuid.uuid4().hex}"
            if root is None
            else str(root)
        )
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(self.root)
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if self.is_scratch:
            self._files.mkdirs(root_path)
            self._files.deleteOnExit(root_path)

    def path(self, name: str) -> str:
        """Return the full path of an output, rejecting names that point to the root or outside it."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name an output inside the store.")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def is_finished(self, name: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker."""
        return self.exists(f"{name}/_SUCCESS")

    def mark_finished(self, name: str) -> None:
        """Add a ``_SUCCESS`` marker to a directory that was written in several steps."""
        self._write_file(f"{name}/_SUCCESS", "")

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path(name)))
        return sorted(entry.getPath().getName() for entry in entries)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the table if it is already committed; otherwise call ``build`` and materialize the result."""
        if self.is_finished(name):
            log.info("Reusing %s", self.path(name))
            return self.read_table(name)
        log.info("Building %s", self.path(name))
        return self.write_table(name, build())

    def read_table(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_table(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        frame.write.partitionBy(*partition_by).parquet(
            self.path(name), mode="overwrite", compression="zstd"
        )
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def write_csv(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        rows: int = 0,
    ) -> None:
        """Write CSV part files, each with a header. Reading them in filename order preserves row order.

        The files are compressed if the expected row count, ``rows``, exceeds `MAX_UNCOMPRESSED_ROWS`.
        """
        _text_writer(frame, rows).partitionBy(*partition_by).csv(
            self.path(name), header=True
        )

    def write_lines(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        rows: int = 0,
    ) -> None:
        """Write the ``line`` column as text part files, ordered and compressed as in `write_csv`."""
        lines = frame.select(*partition_by, "line")
        _text_writer(lines, rows).partitionBy(*partition_by).text(self.path(name))

    def write_manifest(self, name: str, feature_names: Sequence[str]) -> None:
        """Write feature names to a single-column CSV file, in vector index order."""
        self._write_file(
            f"manifests/{name}.csv",
            "".join(f"{line}\n" for line in ("feature_name", *feature_names)),
        )

    def read_manifest(self, name: str) -> list[str]:
        """Read the feature names from a manifest, in vector index order."""
        return self._read_file(f"manifests/{name}.csv").splitlines()[1:]

    def write_json(self, name: str, content: Mapping[str, object]) -> None:
        """Write a small JSON document, such as fitted encodings or model settings."""
        self._write_file(
            f"{name}.json", json.dumps(content, indent=2, sort_keys=True) + "\n"
        )

    def read_json(self, name: str) -> dict:
        """Read a document written by `write_json`."""
        return json.loads(self._read_file(f"{name}.json"))

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a job's metrics and write them, sorted by name, to ``reports/<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics, sort_keys=True))
        self.write_json(f"reports/{name}", metrics)

    def _write_file(self, name: str, text: str) -> None:
        with closing(
            self._files.create(self._hadoop_path(self.path(name)), True)
        ) as stream:
            stream.write(text.encode())

    def _read_file(self, name: str) -> str:
        if not self.exists(name):
            raise FileNotFoundError(self.path(name))
        with closing(self._files.open(self._hadoop_path(self.path(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary table. Unlike a checkpoint, it has column pruning and size statistics."""
    return Store(frame.sparkSession).write_table("table", frame)


def _text_writer(frame: DataFrame, rows: int) -> DataFrameWriter:
    return frame.write.mode("overwrite").options(
        **(_GZIP_OPTIONS if rows > MAX_UNCOMPRESSED_ROWS else {})
    )
