import gzip
import hashlib
import io
import random
from base64 import b32encode

import pytest
from hypothesis import given
from hypothesis import strategies as st

from convlift.llm import jobs
from convlift.llm.warc import read_archives, resolve_revisits, write_archives
from convlift.llm.warc_records import decode_records, compute_digest, encode_record
from convlift.runtime import create_small_dataframe
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a WARC header injection and a record injection attempt.
EDGE_CASE_PAGES = [
    (7, "https://a.example/7", "<p>é</p>"),
    (3, "https://a.example/3", "<p>é</p>"),
    (None, "https://a.example/none", "<p>é</p>"),
    (4, None, None),
    (5, "https://a.example/x y\r\nWARC-Type: revisit", ""),
    (6, "https://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *[(8, "https://a.example/8", "twice")] * 2,
    (9, "https://a.example/9", generate_text(9, 1000) * 900),
]


def make_resource_record(block, **headers):
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Payload-Digest": compute_digest(block),
            **headers,
        },
        block,
    )


def decode_archive(archive):
    return [
        record.error or record.payload for record in decode_records(io.BytesIO(archive))
    ]


@given(st.lists(st.binary(max_size=200), max_size=5))
def test_arbitrary_payloads_round_trip_with_correct_offsets(blocks):
    members = [make_resource_record(block) for block in blocks]
    records = list(decode_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:index])) for index in range(len(members))
    ]


def test_decoder_reports_corrupt_records_and_continues():
    # Each case corrupts the middle record in a different way.
    random_payload = random.Random(0).randbytes(50_000)
    member = make_resource_record(random_payload)
    uncompressed = gzip.decompress(make_resource_record(b"middle"))
    corrupt_records = {
        "incorrect data check": member[:20_000] + b"\x00" * 9 + member[20_009:],
        "incorrect header check": b"not gzip at all",
        "block digest mismatch": gzip.compress(
            uncompressed.replace(b"middle", b"muddle")
        ),
        "payload digest mismatch": make_resource_record(
            b"middle", **{"WARC-Payload-Digest": compute_digest(b"other")}
        ),
        "where Content-Length says": gzip.compress(
            uncompressed.replace(b"Length: 6", b"Length: 99999999999999")
        ),
        "no WARC version line": gzip.compress(b"hello"),
    }
    for message, middle in corrupt_records.items():
        first, error, last = decode_archive(
            make_resource_record(b"first") + middle + member
        )
        assert (first, last) == (b"first", random_payload) and message in error
    assert decode_archive(make_resource_record(b"first") + member[:-3]) == [
        b"first",
        "the archive ends inside a gzip member",
    ]


def test_decodes_records_from_third_party_writers():
    record = b"WARC/1.0\r\ncontent-length:2\r\nWARC-Block-Digest:\r\n SHA-256:%s\r\n\r\nhi\r\n\r\n"
    assert decode_archive(
        gzip.compress(2 * (record % hashlib.sha256(b"hi").hexdigest().encode()))
    ) == [b"hi", b"hi"]


@pytest.mark.parametrize("through_spark", [False, True])
def test_pages_round_trip_through_archives(spark, as_if_large, tmp_path, through_spark):
    archive_dir = tmp_path / "a folder%20+"
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
        "payload",
        "digest",
    )
    assert sum(
        row.records for row in write_archives(pages_df, str(archive_dir)).collect()
    ) == len(EDGE_CASE_PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )

    rows = resolve_revisits(
        read_archives(spark, str(archive_dir), through_spark=through_spark), "payload"
    ).collect()
    assert {row.error for row in rows} == {None}
    restored = [(row.page_id, (row.original or row).payload.decode()) for row in rows]
    assert sorted(restored, key=str) == sorted(
        ((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES), key=str
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        create_small_dataframe(spark, EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'"), "page_id"
    ) == [(None,), (7,)]


def test_archived_pages_reports_payload_metadata_and_revisit_targets(
    spark, corpus_folder
):
    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {7: 3, None: 3, 5: 4}.get(page_id)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = collect_sorted_rows(
        jobs.archived_pages(spark, corpus_folder(pages=EDGE_CASE_PAGES))
    )
    assert sorted(actual, key=str) == sorted(
        (make_expected_row(page_id, html) for page_id, _, html in EDGE_CASE_PAGES),
        key=str,
    )
