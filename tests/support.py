"""Shared test helpers for Spark sessions, small test tables and comparisons against DuckDB."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from convlift.sources.tables import SCHEMAS, table_path

# Disable auto-broadcast joins and AQE partition coalescing so small tables get the same plans as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}


def create_local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named source table.

    Missing columns default to null, except ``row_id``, which defaults to increasing, non-consecutive values.
    """
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    return pa.Table.from_pylist(
        [{"row_id": 10 * index, **row} for index, row in enumerate(rows, start=1)],
        schema,
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def read_text_lines(export_dir: Path) -> list[str]:
    """Read lines from the part files of a text export in filename order."""
    return [
        line
        for part in sorted(export_dir.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_csv_records(export_dir: Path) -> list[dict[str, str]]:
    """Read records from the part files of a CSV export in filename order."""
    parts = sorted(export_dir.glob("part-*"))
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def compute_pairwise_auc(
    labels: Sequence[float], scores: Sequence[float]
) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair. Return None if there are no pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    concordance = (positives > negatives) + (positives == negatives) / 2
    return float(concordance.mean()) if concordance.size else None


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [name for name, dtype in actual_df.dtypes if "double" not in dtype]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-18, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
