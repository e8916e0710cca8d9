"""Tests for stage materialization, reuse and invalidation in the feature build."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from convlift.operators.vectors import feature_names
from convlift.plans import features, ingest
from convlift.plans.build import FeatureBuild
from convlift.plans.features_sql import SCORING_SET, TRAINING_SET
from convlift.plans.ingest_sql import CLICK_CSV_INGEST, TRAINING_SET_UPDATE
from convlift.runtime import cached, session_settings
from convlift.sources.tables import table_path
from tests.awkward_data import generate_edge_case_tables
from tests.planted_data import generate_tables_with_signal
from tests.support import (
    make_arrow_table,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def get_completed_stages(store) -> set[tuple[str, int]]:
    """Return the kind and ``_SUCCESS`` marker modification time of each completed stage."""
    return {
        (marker.parts[-3], marker.stat().st_mtime_ns)
        for marker in Path(store.root).glob("stages/*/*/_SUCCESS")
    }


def get_stage_kinds_written_since(store, stages_before) -> set[str]:
    return {kind for kind, _ in get_completed_stages(store) - stages_before}


def test_training_build_reports_counts_and_shares_stages_with_scoring(
    spark, awkward_data, store
):
    training_df = features.training_set(spark, awkward_data, store.root)
    expected_report = {
        "rows": training_df.count(),
        "positives": training_df.filter("label = 1").count(),
        "features": 156,
    }
    assert store.read_json("reports/training_set_standard") == expected_report
    manifest = Path(store.path("manifests/standard.csv"))
    names = store.read_manifest("standard")
    manifest_mtime = manifest.stat().st_mtime_ns
    stages_before = get_completed_stages(store)
    assert names == sorted(names)

    features.scoring_set(spark, awkward_data, store.root)
    assert get_stage_kinds_written_since(store, stages_before) == {
        "test_clicks",
        "scoring_set",
    }
    assert manifest.stat().st_mtime_ns == manifest_mtime


def test_interrupted_build_resumes_from_completed_stages(spark, awkward_data, store):
    features.training_set(spark, awkward_data, store.root)
    for kind in ("installs", "training_set"):
        next(Path(store.root).glob(f"stages/{kind}/*/_SUCCESS")).unlink()
    stages_before = get_completed_stages(store)
    assert_same_table(
        features.training_set(spark, awkward_data, store.root),
        run_sql(awkward_data, TRAINING_SET),
    )
    assert get_stage_kinds_written_since(store, stages_before) == {
        "installs",
        "training_set",
    }


def test_refresh_overwrites_only_final_tables(spark, awkward_data, store):
    expected = features.feature_table_refresh(spark, awkward_data, store.root).toArrow()
    stages_before = get_completed_stages(store)
    assert_same_table(
        features.feature_table_refresh(spark, awkward_data, store.root), expected
    )
    assert get_stage_kinds_written_since(store, stages_before) == {
        "training_set",
        "scoring_set",
    }
    assert len(get_completed_stages(store)) == len(stages_before)


def test_source_change_invalidates_only_dependent_stages(spark, tmp_path, store):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables())
    features.scoring_set(spark, data_dir, store.root)
    stages_before = get_completed_stages(store)
    updated_profiles = make_arrow_table(
        "user_profiles", generate_edge_case_tables(seed=2)["user_profiles"]
    )
    pq.write_table(updated_profiles, table_path(data_dir, "user_profiles"))
    assert_same_table(
        features.scoring_set(spark, data_dir, store.root),
        run_sql(data_dir, SCORING_SET),
    )
    assert get_stage_kinds_written_since(store, stages_before) == {
        "user_profiles",
        "scoring_set",
    }


def test_named_input_version_is_reused_without_reading_sources(
    spark, awkward_data, tmp_path, store
):
    requests = [(270000, "monday")]
    first_run = features.feature_table_materialize(
        spark, awkward_data, store.root, requests=requests
    ).first()
    second_run = features.feature_table_materialize(
        spark, str(tmp_path / "absent"), store.root, requests=requests
    ).first()
    assert (first_run.reused, second_run.reused, second_run.row_count) == (
        False,
        True,
        first_run.row_count,
    )


@pytest.mark.parametrize(
    "change", [{"cutoff": 280000}, {"widths": [100] * 11}, {"input_version": "b"}]
)
def test_stage_names_depend_on_build_parameters(spark, store, change):
    baseline_build = FeatureBuild(spark, "data", store.root, input_version="a")
    changed_build = FeatureBuild(
        spark, "data", store.root, **{"input_version": "a", **change}
    )
    assert baseline_build.window_ratios().name != changed_build.window_ratios().name
    assert baseline_build.training_set().name != changed_build.training_set().name


def test_large_builds_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, awkward_data, as_if_large
):
    build = FeatureBuild(spark, awkward_data)
    for stage in (
        build.window_ratios(),
        build.installs(),
        build.training_set(),
        build.scoring_set(),
    ):
        plan = get_physical_plan(stage.compute())
        assert not [
            pattern
            for pattern in ("Python", "SinglePartition", "Cartesian", "NestedLoop")
            if pattern in plan
        ]


def test_out_of_order_and_duplicate_deliveries_match_full_rebuild(
    spark, awkward_data, tmp_path, store
):
    lines = pq.read_table(table_path(awkward_data, "delimited_lines")).to_pylist()
    valid_clicks_sql = (
        f"FROM ({CLICK_CSV_INGEST}) WHERE label IS NOT NULL AND clickTime IS NOT NULL"
    )
    first_file = min(run_sql(awkward_data, valid_clicks_sql)["file_name"].to_pylist())
    partial_delivery_dir = write_tables(
        tmp_path,
        delimited_lines=[line for line in lines if line["file_name"] != first_file],
    )
    ingest.training_set_update(
        spark, awkward_data, store.root, delivery_dir=partial_delivery_dir
    )
    stages_before = get_completed_stages(store)
    ingest.training_set_update(spark, awkward_data, store.root)
    assert get_stage_kinds_written_since(store, stages_before) == {
        "train_clicks",
        "user_traffic",
        "user_windows",
        "training_set",
    }

    stages_before = get_completed_stages(store)
    replayed_df = ingest.training_set_update(
        spark, awkward_data, store.root, delivery_dir=partial_delivery_dir
    )
    assert_same_table(replayed_df, run_sql(awkward_data, TRAINING_SET_UPDATE))
    assert (
        get_completed_stages(store),
        store.read_json("reports/training_set_update")["added_rows"],
    ) == (stages_before, 0)


def test_small_batch_filters_users_and_installs_before_shuffle(spark, tmp_path):
    tables = generate_tables_with_signal(clicks=50)
    tables["user_profiles"] = [
        {"userID": user, "age": user % 80} for user in range(20_000)
    ]
    tables["user_installedapps"] = [
        {"userID": user, "appID": 11} for user in range(20_000)
    ]
    data_dir = write_tables(tmp_path, **tables)
    build = FeatureBuild(
        spark, data_dir, widths=[100], histories=["user"], history_widths=[9999]
    )
    expected = collect_sorted_rows(
        build.load(build.scoring_set()).filter("row_id <= 50")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with cached(
            build.load(build.clicks("test")).filter("row_id <= 50")
        ) as batch_df:
            serving_df = build.serving_rows(batch_df)
            plan_lines = get_physical_plan(serving_df).splitlines()
            assert collect_sorted_rows(serving_df) == expected
    for column in ("known_age", "installTime"):
        scan_index = next(
            index
            for index, line in enumerate(plan_lines)
            if "FileScan" in line and column in line
        )
        downstream_operator = next(
            line
            for line in reversed(plan_lines[:scan_index])
            if "Join" in line or "Exchange" in line
        )
        assert (
            "BroadcastHashJoin" in downstream_operator
            and "LeftSemi" in downstream_operator
        )


def test_final_tables_are_sorted_by_click_time_within_files(
    spark, planted_data, store, as_if_large
):
    FeatureBuild(spark, planted_data, store.root).model_inputs()
    times_per_file = [
        pq.read_table(part)["clickTime"].to_pylist()
        for part in Path(store.root).glob("stages/*_set/*/part-*")
    ]
    assert sum(map(len, times_per_file)) == 3200
    assert all(times == sorted(times) for times in times_per_file)


def test_incremental_update_joins_only_new_clicks_and_matches_full_build(
    spark, awkward_data, store
):
    FeatureBuild(spark, awkward_data, store.root).training_rows()
    updated_df = ingest.training_set_update(spark, awkward_data, store.root)
    assert len(store.children("stages/train_clicks")) == 1
    assert collect_sorted_rows(updated_df) == collect_sorted_rows(
        ingest.training_set_update(spark, awkward_data)
    )


def test_final_stages_shuffle_clicks_once_for_user_and_install_joins(
    spark, planted_data, as_if_large
):
    for stage in FeatureBuild(spark, planted_data).final_stages():
        assert (
            get_physical_plan(stage.compute()).count("Exchange hashpartitioning(userID")
            == 2
        )


def test_profile_deduplication_shares_one_min_by_across_columns(spark, tmp_path):
    users = [
        {"userID": 1, "gender": 2},
        {"userID": 1, "gender": 1, "age": 30, "hometown": 5},
        {"age": 9},
    ]
    profiles_df = (
        FeatureBuild(spark, write_tables(tmp_path, user_profiles=users))
        .dimension("user_profiles")
        .compute()
    )
    assert get_physical_plan(profiles_df).count("partial_min_by") == 2
    assert collect_sorted_rows(
        profiles_df, "userID", "gender", "age", "hometown", "known_age"
    ) == [(1, 2, None, None, 30)]
