"""Test that streaming jobs match their batch results regardless of arrival order, failures or restarts."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from convlift.operators.layouts import standard_layout
from convlift.plans import features_sql
from convlift.runtime import create_small_dataframe
from convlift.sources.tables import table_path
from convlift.streaming import jobs
from convlift.streaming.jobs_sql import (
    EARLIEST_INSTALLS,
    HOURLY_REPORT,
    INSTALLED_FLAGS,
    MINUTE_COUNTS,
    USER_HISTORY,
)
from convlift.streaming.tables import AppendTable, UpsertTable
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


class StreamingSource:
    """A source directory that simulates streaming input by appending Parquet files to its tables."""

    def __init__(self, source_dir: Path):
        self.data_dir = str(source_dir)
        self._numbers = count()

    def add(self, table_name: str, rows: list[dict]) -> None:
        table_dir = Path(table_path(self.data_dir, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{next(self._numbers)}.parquet",
        )

    def add_all_but(
        self, tables: dict[str, list[dict]], excluded_tables: list[str]
    ) -> None:
        for table_name in tables.keys() - excluded_tables:
            self.add(table_name, tables[table_name])


@pytest.fixture
def inbox(tmp_path):
    return StreamingSource(tmp_path / "inbox")


def grouped_scoring_rows(spark, data_dir, store_dir):
    return standard_layout().grouped(
        jobs.follow_scoring_rows(spark, data_dir, store_dir)
    )


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        pytest.param(
            jobs.follow_minute_counts,
            ["train_clicks"],
            MINUTE_COUNTS,
            id="minute counts",
        ),
        pytest.param(
            jobs.follow_installs, ["user_app_actions"], EARLIEST_INSTALLS, id="installs"
        ),
        pytest.param(
            jobs.follow_predictions, ["scored_clicks"], HOURLY_REPORT, id="predictions"
        ),
        pytest.param(
            jobs.follow_user_history, ["train_clicks"], USER_HISTORY, id="user history"
        ),
        pytest.param(
            jobs.follow_installed_flags,
            ["train_clicks", "user_app_actions"],
            INSTALLED_FLAGS,
            id="flags",
        ),
        pytest.param(
            grouped_scoring_rows,
            ["test_clicks"],
            features_sql.SCORING_SET,
            id="scoring rows",
        ),
    ],
)
def test_stream_matches_batch_result_after_restarts_and_crash_before_commit(
    spark, awkward_data, inbox, store, monkeypatch, job, streamed, statement
):
    tables = generate_edge_case_tables()
    original_write = AppendTable.write
    inbox.add_all_but(tables, streamed)

    def process_chunk(chunk_index):
        for table_name in streamed:
            inbox.add(table_name, tables[table_name][chunk_index::3])
        return job(spark, inbox.data_dir, store.root)

    def write_then_crash(table, batch_df, batch_id):
        original_write(table, batch_df, batch_id)
        raise OSError("stopped before the batch was committed")

    process_chunk(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(AppendTable, "write", write_then_crash)
        process_chunk(1)
    assert_same_table(process_chunk(2), run_sql(awkward_data, statement))


def test_late_arriving_install_flags_only_clicks_after_install_time(
    spark, inbox, store, as_if_large
):
    def run_and_collect_flags():
        result_df = jobs.follow_installed_flags(spark, inbox.data_dir, store.root)
        return [
            flag for _, flag in collect_sorted_rows(result_df, "row_id", "installed")
        ]

    inbox.add("ad_creatives", [{"creativeID": 1, "appID": 5}])
    inbox.add("user_installedapps", [])
    inbox.add(
        "train_clicks",
        [
            {"userID": 2, "creativeID": 1, "clickTime": time}
            for time in (170000, 180000, 190000)
        ],
    )
    inbox.add("user_app_actions", [{"userID": 2, "appID": 5, "installTime": 190000}])
    assert run_and_collect_flags() == [0, 0, 1]
    inbox.add(
        "user_app_actions",
        [{"userID": 2, "appID": 5, "installTime": time} for time in (None, 170001)],
    )
    assert run_and_collect_flags() == [0, 1, 1]


def test_install_is_counted_when_ad_creative_arrives_later(spark, inbox, store):
    for table_name in ("ad_creatives", "user_installedapps", "train_clicks"):
        inbox.add(table_name, [])
    inbox.add("user_app_actions", [{"userID": 2, "appID": 5, "installTime": 170000}])
    jobs.follow_installed_flags(spark, inbox.data_dir, store.root)
    inbox.add("ad_creatives", [{"creativeID": 1, "appID": 5}])
    inbox.add("train_clicks", [{"userID": 2, "creativeID": 1, "clickTime": 180000}])
    assert collect_sorted_rows(
        jobs.follow_installed_flags(spark, inbox.data_dir, store.root)
    ) == [(10, 2, 5, 1.0)]


def test_stream_without_input_files_returns_empty_table(spark, inbox, store):
    Path(table_path(inbox.data_dir, "user_app_actions")).mkdir(parents=True)
    result_df = jobs.follow_installs(spark, inbox.data_dir, store.root)
    assert (result_df.columns, result_df.count()) == (
        ["userID", "appID", "installTime"],
        0,
    )


def test_upsert_handles_snapshots_and_replayed_or_uncommitted_batches(spark, store):
    table = UpsertTable(store, "table", "key int, value int", ["key"], snapshot_every=2)
    expected = {}
    for batch_id in range(7):
        previous_rows = sorted(expected.items())
        updates = {
            batch_id % 3: batch_id or None,
            10 + batch_id: 0,
            99: None if batch_id % 2 else batch_id,
        }
        expected |= updates
        batch_df = create_small_dataframe(spark, updates.items(), "key int, value int")
        table.write(batch_df, batch_id)
        Path(store.path(f"tables/table/batches/{batch_id:010d}/_SUCCESS")).unlink()
        assert collect_sorted_rows(table.read()) == previous_rows
        table.write(batch_df, batch_id)
        assert collect_sorted_rows(table.read(before=batch_id)) == previous_rows
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_upsert_reads_and_merges_only_affected_partitions(spark, store):
    def get_input_files(**options):
        return set(table.read(**options).inputFiles())

    table = UpsertTable(
        store,
        "table",
        "key int, value int",
        ["key"],
        snapshot_every=2,
        section=expr("key div 10"),
    )
    for batch_id, keys in enumerate([(1, 11, 21), (2, 11), (3,), (1,), (4,), (), (2,)]):
        table.write(
            create_small_dataframe(
                spark, [(key, batch_id) for key in keys], "key int, value int"
            ),
            batch_id,
        )
        if batch_id == 2:
            unchanged_files = get_input_files(sections=[1, 2])
    assert (
        get_input_files(sections=[1, 2]) == unchanged_files
        and get_input_files(sections=[0]) == get_input_files() - unchanged_files
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 3),
        (2, 6),
        (3, 2),
        (4, 4),
        (11, 1),
        (21, 0),
    ]


def test_installed_flags_job_reads_large_click_batch_once(
    spark, tmp_path, store, as_if_large, monkeypatch
):
    source = StreamingSource(tmp_path / "inbox")
    original_write = UpsertTable.write
    plans = {}

    def capture_plan_and_write(table, batch_df, batch_id):
        plans[table.name] = get_physical_plan(batch_df)
        return original_write(table, batch_df, batch_id)

    monkeypatch.setattr(UpsertTable, "write", capture_plan_and_write)
    source.add_all_but(generate_edge_case_tables(), [])
    flags_df = jobs.follow_installed_flags(spark, source.data_dir, store.root)
    assert_same_table(flags_df, run_sql(source.data_dir, INSTALLED_FLAGS))
    assert plans["tables/installed_flags"].count("SortMergeJoin [creativeID") == 1
