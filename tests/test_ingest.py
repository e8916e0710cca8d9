"""Tests for file ingestion. All file contents, including the corrupt ones, are synthetic."""

import bz2
import gzip
import zlib
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from convlift.plans import ingest
from convlift.runtime import session_settings
from convlift.sources.csv_files import _read_headers, read_csv_table
from convlift.sources.tables import FEATURE_SOURCES, read_table, get_schema
from tests.awkward_data import USER_FILES, generate_edge_case_tables
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "delivery").mkdir()
    return tmp_path / "delivery"


def read_user_app_csv(spark, path, **options):
    return read_csv_table(
        spark, str(path), StructType.fromDDL("userID bigint, appID bigint"), **options
    )


def write_source_csv_tables(output_dir: Path) -> None:
    """Write the edge-case tables as CSV in reverse column order, adding a GBK text column to ``user_profiles``."""
    for table in FEATURE_SOURCES:
        names = get_schema(table).names[::-1]
        records = [
            names,
            *(
                [str(row[name]).replace("None", "") for name in names]
                for row in generate_edge_case_tables()[table]
            ),
        ]
        # The second GBK byte of this character is a backslash, which would escape the closing quote.
        extra_fields = ['"乗"'] if table == "user_profiles" else []
        (output_dir / f"{table}.csv").write_text(
            "".join(",".join(extra_fields + record) + "\n" for record in records), "gbk"
        )


def test_load_source_tables_preserves_data_and_is_idempotent(
    spark, delivery, awkward_data, store
):
    write_source_csv_tables(delivery)
    ingest.load_source_tables(spark, str(delivery), store.root)
    column_stats_df = ingest.load_source_tables(spark, str(delivery), store.root)

    expected = []
    for table in FEATURE_SOURCES:
        loaded_df = read_table(spark, store.path("tables"), table)
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
            read_table(spark, awkward_data, table)
        )
        rows = generate_edge_case_tables()[table]
        for name in get_schema(table).names:
            non_nulls = [row[name] for row in rows if row[name] is not None]
            expected.append(
                (
                    table,
                    name,
                    len(rows),
                    len(rows) - len(non_nulls),
                    len(set(non_nulls)),
                    min(non_nulls),
                    max(non_nulls),
                )
            )
    assert collect_sorted_rows(column_stats_df) == sorted(expected)


def test_missing_source_fails_before_any_write(spark, delivery, store):
    write_source_csv_tables(delivery)
    (delivery / "ad_positions.csv").unlink()
    with pytest.raises(FileNotFoundError, match="ad_positions.csv"):
        ingest.load_source_tables(spark, str(delivery), store.root)
    assert not store.exists("tables")


def test_column_order_is_resolved_per_file(spark, delivery):
    (delivery / "a.csv").write_text("userID,appID\n1,2\n,\n1,2\n")
    (delivery / "b [1] 50%+.csv").write_bytes(
        b'\xef\xbb\xbf"appID",note,userID\r\n4,userID,3\r\n'
    )
    (delivery / "empty.csv").write_text("")
    assert collect_sorted_rows(read_user_app_csv(spark, delivery)) == [
        (None, None),
        (1, 2),
        (1, 2),
        (3, 4),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("userID\n1\n", "columns appID"), ("1,2\n", "userID, appID"), ("", "no header")],
)
def test_error_reports_missing_columns_or_header(spark, delivery, text, complaint):
    (delivery / "a.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_user_app_csv(spark, delivery)


def test_malformed_value_raises_instead_of_becoming_null(spark, delivery):
    (delivery / "a.csv").write_text("userID,appID\n1,many\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_user_app_csv(spark, delivery).collect()


def test_generated_row_ids_are_sequential_across_splits_and_files(spark, delivery):
    (delivery / "1.csv").write_text("x,y\n" + "".join(f"{x},0\n" for x in range(3000)))
    (delivery / "2.csv").write_text(
        "y,x\n" + "".join(f"0,{x}\n" for x in range(3000, 5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv_table(
            spark,
            str(delivery),
            StructType.fromDDL("row_id bigint, x int"),
            number_rows=True,
        )
    assert collect_sorted_rows(df) == [(x, x) for x in range(5000)]


def test_headers_are_read_without_full_file_scan(spark, delivery):
    # Truncate the gzip file so that a full scan fails.
    lines = "appID,userID\n" + "".join(
        f"{number},{number}\n" for number in range(2_000_000)
    )
    (delivery / "cut.csv.gz").write_bytes(
        gzip.compress(lines.encode(), compresslevel=1)[:-100]
    )
    user_apps_df = read_user_app_csv(spark, delivery)
    assert user_apps_df.first() == (0, 0)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        user_apps_df.count()


def test_headers_are_read_from_file_list_without_text_scan(spark, delivery):
    (delivery / "ä [1] 50%+.csv").write_bytes(b"\xef\xbb\xbfuserID,appID\r1,2\r")
    (delivery / "b.csv.bz2").write_bytes(bz2.compress(b"appID,userID\r\n4,3\r\n"))
    (delivery / "empty.csv.gz").write_bytes(gzip.compress(b""))
    headers_df = _read_headers(spark, str(delivery), ["userID"])
    assert collect_sorted_rows(headers_df, "header") == [
        ("appID,userID",),
        ("userID,appID",),
    ]
    assert "FileScan text" not in get_physical_plan(
        headers_df
    ) and "LocalLimit" not in get_physical_plan(headers_df)


def test_supports_hadoop_specific_codecs_and_file_systems(spark, delivery):
    (delivery / "a.csv").write_text("userID,appID\n1,2\n")
    with session_settings(
        spark, {"fs.viewfs.mounttable.deliveries.link./in": delivery.parent.as_uri()}
    ):
        assert collect_sorted_rows(
            read_user_app_csv(spark, "viewfs://deliveries/in/delivery")
        ) == [(1, 2)]
    (delivery / "b.csv.deflate").write_bytes(zlib.compress(b"appID,userID\n4,3\n"))
    assert collect_sorted_rows(read_user_app_csv(spark, delivery)) == [(1, 2), (3, 4)]


def test_gbk_lines_are_classified_by_first_validation_error(spark, delivery, store):
    for name, lines in USER_FILES.items():
        (delivery / name).write_bytes(b"\n".join(lines) + b"\n")
    ingest.load_text_files(spark, str(delivery), store.root, table="user_csv_lines")
    parsed_df = ingest.user_csv_gbk_ingest(spark, store.path("tables"), store.root)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "row_id", "status", "userID", "age", "gender", "bad_line"
        )
    ] == [
        ("bad_encoding", None, None, None, None),
        ("ok", 1, 30, None, None),
        ("ok", 2, 31, None, None),
        ("bad_value", None, None, None, "三十,3,"),
        ("bad_value", None, None, None, "３０,4,"),
        ("field_count", None, None, None, "30，5，"),
        ("bad_encoding", None, None, None, None),
        ("bad_encoding", None, None, None, None),
        ("ok", 7, 30, None, None),
    ]
    bad_encoding_df = store.read_table("ingest/users/outcome=quarantined").filter(
        "status = 'bad_encoding'"
    )
    assert collect_sorted_rows(bad_encoding_df, "line_bytes") == [
        (b"1,2",),
        (b"30,6,\xd0",),
        (b"\xff",),
    ]


def test_gbk_decoding_matches_python_codec(spark, small_data):
    bytes_by_row_id = dict(
        collect_sorted_rows(
            read_table(spark, small_data, "user_csv_lines"), "row_id", "line_bytes"
        )
    )
    for row in ingest.user_csv_gbk_ingest(spark, small_data).collect():
        text = bytes_by_row_id[row.row_id].decode("gbk", errors="replace")
        assert (row.status == "bad_encoding") == ("�" in text)
        if row.status == "ok":
            expected_values = [int(field) for field in text.split(",") if field.strip()]
            assert sorted(value for value in row[3:-1] if value is not None) == sorted(
                expected_values
            )
        elif row.status != "bad_encoding":
            assert row.bad_line == text


def test_click_ingest_is_idempotent(spark, awkward_data, store):
    ingest.click_csv_ingest(spark, awkward_data, store.root)
    parsed_df = ingest.click_csv_ingest(spark, awkward_data, store.root)
    accepted_df, quarantined_df = (
        store.read_table(f"ingest/clicks/outcome={outcome}")
        for outcome in ("accepted", "quarantined")
    )
    assert parsed_df.count() == parsed_df.select("row_id").distinct().count()
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        parsed_df.filter("status = 'ok'")
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        parsed_df.filter("status <> 'ok'")
    )
