"""Spark source and sink for WARC archives. Each task streams its own files, so archives can be of any size."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, length, sha1, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from convlift.llm.text import text_or_empty
from convlift.llm.warc_records import (
    BLANK_LINE,
    decode_records,
    compute_digest,
    encode_record,
)
from convlift.operators.joins import lookup
from convlift.sources.store import stored

RECORD_SCHEMA = "file string, offset bigint, headers map<string, string>, payload binary, error string"
# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BUFFER_BYTES = 2**22
RECORDS_PER_BATCH = 2_000


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``. Return each ``file`` and its ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the lowest ``page_id`` (nulls last) become
    responses, and the rest become revisits without a payload. A null html is written as an empty payload, a null url
    as ``about:blank``, and other columns are ignored.

    ``folder`` must be empty or new, on a file system that PyArrow can access from every executor. Each task writes
    one archive to a hidden temporary file and then renames it, so task retries do not duplicate records.
    """
    folder = _qualify_path(pages_df.sparkSession, folder)
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    if fs.get_file_info(FileSelector(root)):
        raise FileExistsError(f"{folder} is not empty.")

    payloads_df = pages_df.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", unhex(sha1("payload")))
    page_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    by_digest = payloads_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = (
        by_digest.agg(F.min(page_key).alias("original"), count("*").alias("times"))
        .where("times > 1")
        .drop("times")
    )
    joined_df = lookup(
        payloads_df, stored(duplicates_df), ["digest"], deal_by=["page_id", "url"]
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return stored(
        joined_df.drop("digest").mapInArrow(
            partial(_write_partition, folder, date), "file string, records bigint"
        )
    )


def read_archives(
    spark: SparkSession, path: str, *, through_spark: bool = False
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path into one row per record, validating framing and digests.

    The result has the `RECORD_SCHEMA` columns plus ``record_type``, ``record_id``, ``refers_to_id``, ``url``,
    ``page_id`` and ``payload_digest`` from the headers. Corruption is reported in ``error`` and does not stop the scan.
    The payload of an HTTP record is its raw body. With ``through_spark``, files are loaded by Spark's own reader,
    which supports every Hadoop file system but holds each file entirely in memory.
    """
    archives_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    files_df = (
        archives_df.select("path", "content")
        if through_spark
        else archives_df.select("path")
    )
    headers = col("headers")
    return files_df.mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_id": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("bigint"),
            "payload_digest": headers["warc-payload-digest"],
        }
    )


def resolve_revisits(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct with the given columns of the response that each revisit refers to.

    It is null for other record types and when the response is missing. ``df`` is scanned more than once.
    """
    responses_df = df.where("record_type = 'response'").select(
        col("record_id").alias("refers_to_id"), *columns
    )
    referenced_ids_df = (
        df.select("refers_to_id").where("refers_to_id IS NOT NULL").distinct()
    )
    originals = responses_df.join(referenced_ids_df, "refers_to_id").groupBy(
        "refers_to_id"
    )
    originals = stored(originals.agg(first(struct(*columns)).alias("original")))
    return lookup(df, originals, ["refers_to_id"], deal_by=["record_id"])


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, as Spark would resolve it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    fs, root = _resolve_file_system(folder)
    name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as archive:
        for record_count, page in enumerate(chain([first_page], pages), start=1):
            archive.write(_encode_page_record(page, date))
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"file": [f"{folder}/{name}"], "records": [record_count]})


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_digest(payload)

    def get_target_uri(row: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            row["url"] or "about:blank",
        )

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([get_target_uri(row), str(row['page_id']), digest])).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    if original is None or original["page_id"] == page["page_id"]:
        return encode_record(headers, http_header + BLANK_LINE + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": get_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, http_header + BLANK_LINE)


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _open_archive(file_entry) as archive:
            for record in decode_records(archive):
                rows.append({"file": file_entry["path"], **vars(record)})
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= BUFFER_BYTES or len(rows) >= RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _open_archive(file_entry: dict) -> BinaryIO:
    if "content" in file_entry:
        return io.BytesIO(file_entry["content"])
    fs, path = _resolve_file_system(file_entry["path"])
    return io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES)
