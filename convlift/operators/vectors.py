"""Feature vector assembly for model training. Feature names are stored in the ``features`` column metadata.

Building an MLlib vector costs several times as much as reading the features. Boosting therefore also accepts a
plain format (an array or struct), and converts only the rows it passes to MLlib.

A bit-packed table stores its binary features in a few 64-bit masks. Its plain format is a struct whose field names
encode vector indexes: ``value_7`` is feature 7, and ``flags_3_5`` holds features 3 and 5 in its lowest bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from convlift.functions.encoders import feature_array
from convlift.runtime import add_codegen_barrier

NAMES_KEY = "feature_names"
# Metadata key for the feature names in a bitmask column, least significant bit first.
FLAGS_KEY = "flag_names"
FLAGS_PER_WORD = 64


def attach_feature_names(
    features: Column, names: Sequence[str], column: str = "features"
) -> Column:
    """Attach feature names, in vector order, as column metadata. They survive a Parquet round trip."""
    return features.alias(column, metadata={NAMES_KEY: list(names)})


def feature_names(df: DataFrame, column: str = "features") -> list[str]:
    """Return the feature names from a column's metadata, or an empty list if the column or names are missing."""
    return (
        list(df.schema[column].metadata.get(NAMES_KEY, ()))
        if column in df.columns
        else []
    )


def pack_flag_columns(
    encoded_df: DataFrame, flag_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Replace each group of binary feature columns with as few 64-bit masks as possible."""
    bitmask_cols = []
    for index, flags in enumerate(
        flags for group in flag_groups for flags in batched(group, FLAGS_PER_WORD)
    ):
        bitmask_sql = " | ".join(
            f"if(`{name}` = 1, shiftleft(1L, {bit}), 0L)"
            for bit, name in enumerate(flags)
        )
        bitmask_cols.append(
            F.expr(bitmask_sql).alias(
                f"flags_{index}", metadata={FLAGS_KEY: list(flags)}
            )
        )
    return (
        add_codegen_barrier(encoded_df)
        .select("*", *bitmask_cols)
        .drop(*(name for group in flag_groups for name in group))
    )


def to_dense_vectors(
    encoded_df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    *,
    plain: bool = False,
) -> DataFrame:
    """Select ``keep`` and assemble the named features, packed or not, into an MLlib vector or ``plain`` format."""
    bitmasks = {
        field.name: field.metadata[FLAGS_KEY]
        for field in encoded_df.schema
        if FLAGS_KEY in field.metadata
    }
    df = encoded_df.select(
        *keep,
        attach_feature_names(
            _build_packed_struct(names, bitmasks) if bitmasks else feature_array(names),
            names,
        ),
    )
    return df if plain else to_mllib_vectors(df)


def to_sparse_vectors(
    parsed_df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    *,
    plain: bool = False,
) -> DataFrame:
    """Select ``keep`` and assemble the parsed sample entries into a sparse MLlib vector or a ``plain`` struct."""
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(len(names)).alias("size"),
        col("indexes").alias("indices"),
        col("values"),
    )
    df = parsed_df.select(*keep, attach_feature_names(sparse_struct, names))
    return df if plain else to_mllib_vectors(df)


def to_mllib_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` from the plain format to MLlib vectors.

    Spark has no function that builds a sparse vector, but it can parse one from JSON without leaving the JVM.
    """
    field = df.schema["features"]
    if isinstance(field.dataType, VectorUDT):
        return df
    if _is_packed(field.dataType):
        df = _unpack_features(df)
        vector = array_to_vector(col("features"))
    elif isinstance(field.dataType, ArrayType):
        vector = array_to_vector(col("features"))
    else:
        vector = from_json(
            to_json(struct("features")), StructType().add("features", VectorUDT())
        )["features"]
    return df.withColumn("features", vector).withMetadata("features", field.metadata)


def entry_columns(df: DataFrame) -> list[Column]:
    """Return the ``indices`` and ``values`` of ``features``, or its struct fields if it is bit-packed.

    Dense vectors get empty indices, since consecutive null lists take quadratic time to write as an Arrow batch.
    """
    data_type = df.schema["features"].dataType
    empty_indices = array().cast("array<int>")
    if _is_packed(data_type):
        return [col("features.*")]
    if isinstance(data_type, ArrayType):
        return [empty_indices.alias("indices"), col("features").alias("values")]
    fields = (
        unwrap_udt("features") if isinstance(data_type, VectorUDT) else col("features")
    )
    return [
        coalesce(fields["indices"], empty_indices).alias("indices"),
        fields["values"].alias("values"),
    ]


def _is_packed(data_type: DataType) -> bool:
    return isinstance(data_type, StructType) and "indices" not in data_type.names


def _build_packed_struct(
    names: Sequence[str], bitmasks: dict[str, list[str]]
) -> Column:
    remaining_indexes = {name: str(index) for index, name in enumerate(names)}
    fields = [
        f"{column} AS flags_{'_'.join(map(remaining_indexes.pop, flags))}"
        for column, flags in bitmasks.items()
    ]
    fields += [
        f"`{name}` AS value_{index}" for name, index in remaining_indexes.items()
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _unpack_features(df: DataFrame) -> DataFrame:
    """Unpack bit-packed ``features`` into an array."""
    exprs = {}
    for field in df.schema["features"].dataType.names:
        prefix, *indexes = field.split("_")
        for bit, index in enumerate(map(int, indexes)):
            exprs[index] = (
                f"features.{field}"
                if prefix == "value"
                else f"double(getbit(features.{field}, {bit}))"
            )
    columns = {f"_feature_{index}": exprs[index] for index in sorted(exprs)}
    wide_df = add_codegen_barrier(
        df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))
    )
    return wide_df.withColumn("features", feature_array(list(columns))).drop(*columns)
