"""Parsers for raw text files loaded as one row per line, with ``row_id``, ``file_name`` and ``line`` columns.

Malformed lines never fail a job. Each line gets a ``status``: 'ok', 'field_count', 'bad_value' or 'bad_encoding'.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    decode,
    get,
    lit,
    min_by,
    octet_length,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from convlift.functions.parsing import parse_decimal, parse_integer, unpadded
from convlift.operators.joins import lookup

# These settings let Spark decode any Java charset and replace malformed bytes instead of failing.
LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def decode_or_null(raw_bytes: Column, encoding: str) -> Column:
    """Decode bytes from a legacy encoding, returning null if they are invalid. Requires `LENIENT_DECODING`.

    Java maps malformed bytes to the replacement character and unassigned codes to private-use characters.
    """
    text = decode(raw_bytes, encoding)
    return when(~text.rlike(r"[\uFFFD\uE000-\uF8FF]"), text)


def get_first_lines(lines: DataFrame, content_col: str = "line") -> DataFrame:
    """Return the first line of each file."""
    return lines.groupBy("file_name").agg(
        F.min("row_id").alias("row_id"),
        min_by(content_col, "row_id").alias(content_col),
    )


def parse_lines_with_header(
    lines: DataFrame, headers: DataFrame, schema: StructType
) -> DataFrame:
    """Parse the non-blank lines after each file's header, adding ``status`` and the integer columns of ``schema``.

    Fields are comma-separated and unquoted. Each column maps to the first exact name match in its file's
    header, and is null if there is no match. A null line indicates a decoding failure.
    """
    header_names = transform(split("line", ","), unpadded)
    file_layouts = headers.withColumn("names", header_names).select(
        "file_name",
        col("row_id").alias("header_id"),
        array_size("names").alias("header_size"),
        array(
            *(array_position("names", name).cast("int") - 1 for name in schema.names)
        ).alias("places"),
    )
    is_data = (col("row_id") != col("header_id")) & ~unpadded(col("line")).eqNullSafe(
        ""
    )
    split_df = (
        lookup(lines, file_layouts, ["file_name"])
        .filter(is_data)
        .withColumn("fields", split("line", ","))
    )

    raw_fields = {
        name: unpadded(get("fields", col("places")[index]))
        for index, name in enumerate(schema.names)
    }
    parsed_fields = {
        field.name: parse_integer(_raw_text_column(field.name), field.dataType)
        for field in schema
    }
    format_error = when(
        col("line").isNull() | col("header_size").isNull(), "bad_encoding"
    )
    format_error = format_error.when(
        array_size("fields") != col("header_size"), "field_count"
    )
    return _parse_and_validate_fields(
        split_df, format_error, raw_fields, parsed_fields
    ).select(*lines.columns, "status", *schema.names)


def parse_labelled_lines(lines: DataFrame, feature_count: int) -> DataFrame:
    """Parse the non-blank lines of headerless TSV files, adding ``status``, ``label`` and ``feature_<i>``."""
    names = ["label", *(f"feature_{index}" for index in range(feature_count))]
    split_df = lines.filter(unpadded(col("line")) != "").withColumn(
        "fields", split("line", "\t")
    )

    raw_fields = {
        name: unpadded(get("fields", index)) for index, name in enumerate(names)
    }
    parsed_fields = {name: parse_decimal(_raw_text_column(name)) for name in names}
    format_error = when(array_size("fields") != len(names), "field_count").when(
        _raw_text_column("label") == "", "bad_value"
    )
    return _parse_and_validate_fields(
        split_df, format_error, raw_fields, parsed_fields
    ).select(*lines.columns, "status", *names)


def _raw_text_column(name: str) -> Column:
    return col(f"{name}_text")


def _parse_and_validate_fields(
    split_df: DataFrame,
    format_error: Column,
    raw_fields: dict[str, Column],
    parsed_fields: dict[str, Column],
) -> DataFrame:
    """Parse each field once and set ``status``. All parsed values are null unless the status is 'ok'."""
    parsed_df = split_df.withColumns(
        {f"{name}_text": text for name, text in raw_fields.items()}
    ).withColumns(parsed_fields)
    has_parse_error = reduce(
        or_,
        (
            col(name).isNull() & (octet_length(_raw_text_column(name)) > 0)
            for name in parsed_fields
        ),
    )
    validated_df = parsed_df.withColumn(
        "fault", format_error.when(has_parse_error, "bad_value")
    )
    valid_fields = {
        name: when(col("fault").isNull(), col(name)) for name in parsed_fields
    }
    return validated_df.withColumns(
        {"status": coalesce("fault", lit("ok")), **valid_fields}
    )
