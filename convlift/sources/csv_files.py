"""Read CSV files with a header line using a declared schema."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce
from operator import or_
from posixpath import splitext
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StringType, StructField, StructType

from convlift.runtime import clone_session
from convlift.sources.tables import without_row_id
from convlift.sources.text_files import BLOCK, in_file_order, with_blocks

# Spark rejects non-Unicode encodings such as GBK unless this is set at read time.
LEGACY_CHARSET_SETTINGS = {"spark.sql.legacy.javaCharsets": "true"}

# Encodings of the source tables whose files are not UTF-8.
SOURCE_ENCODINGS = {"user_profiles": "GBK"}

# Openers that tasks use to read or decompress a file. Other extensions may need a codec that only Spark supports.
OPENERS_BY_EXTENSION = {
    "": io.BufferedReader,
    ".csv": io.BufferedReader,
    ".gz": gzip.open,
    ".bz2": bz2.open,
}
FIRST_LINE_SCHEMA = pa.schema({"file": pa.string(), "line": pa.binary()})

# Prevent a scan from splitting files or combining several files into one partition.
ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "UTF-8",
    *,
    number_rows: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, matching the columns of ``schema`` by header name.

    Spark's reader matches by position, so files are grouped by header and each group is read with
    its own column order. Extra columns are ignored. A missing source or column raises immediately, and a
    malformed value fails the job that reads it. With ``number_rows``, ``row_id`` is generated from each
    row's position in the files, so they do not need that column.
    """
    if number_rows and "row_id" in schema.names:
        return in_file_order(
            _scan(spark, path, without_row_id(schema), encoding), "row_id"
        ).select(*schema.names)
    return _scan(spark, path, schema, encoding).drop(*BLOCK)


def _scan(
    spark: SparkSession, path: str, schema: StructType, encoding: str
) -> DataFrame:
    headers_df = _read_headers(spark, path, schema.names)
    distinct_headers = (
        headers_df.groupBy("header")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .collect()
    )
    if not distinct_headers:
        raise ValueError(f"The CSV source {path} has no header line.")
    group_dfs = []
    for header, example_file in distinct_headers:
        header_columns = [name.strip() for name in next(csv.reader([header]), [])]
        missing_columns = [name for name in schema.names if name not in header_columns]
        if missing_columns:
            raise ValueError(
                f"The header of {unquote(example_file)} lacks the declared columns {', '.join(missing_columns)}."
            )
        fields_by_index = {header_columns.index(field.name): field for field in schema}
        ordered_fields = [
            fields_by_index.get(index, StructField(f"_extra_{index}", StringType()))
            for index in range(len(header_columns))
        ]
        paths = (
            path
            if len(distinct_headers) == 1
            else _get_paths_with_header(header, headers_df)
        )
        df = spark.read.csv(
            paths,
            StructType(ordered_fields),
            header=True,
            encoding=encoding,
            mode="FAILFAST",
        )
        group_dfs.append(with_blocks(df).select(*schema.names, *BLOCK))
    return reduce(DataFrame.union, group_dfs)


def _read_headers(spark: SparkSession, path: str, column_names: list[str]) -> DataFrame:
    """Return each non-empty ``file`` with its first line as ``header``, blank if it contains no expected column name.

    Tasks read only the first line of each file to avoid scanning the data. Falls back to a Spark scan if
    any file needs a file system or codec that only Spark supports.
    """
    try:
        files_df = spark.read.load(path, format="binaryFile").select(
            "_metadata.file_path"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"The CSV source {path} does not exist.") from error
        raise
    first_lines_df = files_df.mapInArrow(
        _read_first_line_batches, "file string, line binary"
    )
    if first_lines_df.filter("line IS NULL").count():
        first_lines_df = _scan_first_lines(spark, path)
    line = col("line").cast("string")
    header = when(reduce(or_, map(line.contains, column_names)), line).otherwise("")
    return first_lines_df.select("file", header.alias("header"))


def _read_first_line_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"file": file_uri, "line": line}
            for file_uri in batch.column(0).to_pylist()
            for line in _read_first_line(file_uri)
        ]
        yield pa.RecordBatch.from_pylist(rows, FIRST_LINE_SCHEMA)


def _read_first_line(file_uri: str) -> list[bytes | None]:
    """Read a file's first line, using the same line delimiters as Spark.

    Returns ``[line]``, ``[]`` for an empty file, or ``[None]`` if the file must be read by Spark instead.
    """
    if (opener := OPENERS_BY_EXTENSION.get(splitext(file_uri)[1])) is None:
        return [None]
    try:
        filesystem, path = FileSystem.from_uri(
            quote(unquote(re.sub("^s3[an]:", "s3:", file_uri)), safe=":/@")
        )
        with filesystem.open_input_stream(
            path, compression=None
        ) as raw_stream, io.TextIOWrapper(opener(raw_stream), "latin-1") as reader:
            line = reader.readline().encode("latin-1").removeprefix(BOM_UTF8)
    except (OSError, EOFError, pa.ArrowException):
        return [None]
    return [line.removesuffix(b"\n")] if line else []


def _scan_first_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = (
        clone_session(spark, ONE_FILE_PER_TASK)
        .read.text(path)
        .filter("_metadata.file_block_start = 0")
    )
    # The lower 33 bits of the ID hold the row index within its partition.
    indexed_df = lines_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id() % 2**33
    )
    return indexed_df.toDF("file", "line", "place").filter("place = 0")


def _get_paths_with_header(header: str, headers_df: DataFrame) -> list[str]:
    """Return the paths of the files with the given header, escaped so that Spark does not treat them as glob patterns."""
    matching_rows = headers_df.filter(col("header") == header).collect()
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file)) for row in matching_rows
    ]
