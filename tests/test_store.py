from pathlib import Path
from types import SimpleNamespace

import pytest

from convlift.runtime import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    session_settings,
    get_shared_dir,
)
from convlift.sources.store import Store
from tests.support import collect_sorted_rows


def test_completed_stage_is_not_rebuilt(spark, store):
    store.stage("stage", lambda: spark.range(3))
    assert (
        store.stage("stage", lambda: pytest.fail("The stage was built again.")).count()
        == 3
    )


def test_stage_without_success_marker_is_rebuilt(spark, store):
    store.stage("stage", lambda: spark.range(100))
    Path(store.path("stage/_SUCCESS")).unlink()
    assert collect_sorted_rows(store.stage("stage", lambda: spark.range(1))) == [(0,)]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a", "a/"])
def test_rejects_paths_at_or_outside_store_root(store, name):
    with pytest.raises(ValueError, match="inside the store"):
        store.path(name)


def test_manifests_and_json_round_trip(store):
    store.write_manifest("layout", ["b", "a_-1"])
    store.write_json("codes", {"性别": [0, 1]})
    assert (
        Path(store.path("manifests/layout.csv")).read_text()
        == "feature_name\nb\na_-1\n"
    )
    assert (store.read_manifest("layout"), store.read_json("codes")) == (
        ["b", "a_-1"],
        {"性别": [0, 1]},
    )
    with pytest.raises(FileNotFoundError):
        store.read_json("absent")


def test_temporary_stores_use_unique_subdirectories_of_shared_dir(spark):
    first_root = Path(Store(spark).root)
    second_root = Path(Store(spark).root)
    assert first_root != second_root
    assert second_root.parent == Path(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(fake_spark)


def test_local_mode_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))
    ] == checkpoint_dirs


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
