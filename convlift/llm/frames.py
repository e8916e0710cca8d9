"""Shared DataFrame helpers for the corpus operators: temporary columns, document keys and literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType


def alias_input_columns(rows: DataFrame, /, **temp_columns: Column | str) -> DataFrame:
    """Give the input columns positional aliases to avoid name collisions, then append ``temp_columns``."""
    aliases = [f"_own{index}" for index in range(len(rows.columns))]
    return rows.select("*", *temp_columns.values()).toDF(*aliases, *temp_columns)


def own_column(rows: DataFrame, name: str) -> Column:
    """Reference a column of ``rows`` by its positional alias, which avoids shuffling an extra copy of it."""
    return col(f"_own{rows.columns.index(name)}")


def restore_input_columns(
    aliased_df: DataFrame,
    rows: DataFrame,
    /,
    *temp_names: str,
    **output_columns: Column,
) -> DataFrame:
    """Undo `alias_input_columns`: select the columns of ``rows``, then ``temp_names`` and ``output_columns``.

    An added column replaces an input column of the same name, keeping its position.
    """
    added_columns = {name.lower(): col(name) for name in temp_names}
    added_columns |= {
        name.lower(): column.alias(name) for name, column in output_columns.items()
    }
    input_columns = [
        added_columns.pop(name.lower(), col(f"_own{index}").alias(name))
        for index, name in enumerate(rows.columns)
    ]
    return aliased_df.select(*input_columns, *added_columns.values())


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key for a document. Keys sort by id, with null ids last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("hash"),
    )


def with_columns_computed_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns via a single-row generator so Catalyst cannot inline them into downstream filters."""
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` and its lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: Sequence, data_type: str | ArrayType) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows using only Spark SQL functions."""
    struct_type = StructType.fromDDL(schema)
    records = array_literal(
        [dict(zip(struct_type.names, row)) for row in rows], ArrayType(struct_type)
    )
    return spark.range(1, numPartitions=1).select(inline(records))
