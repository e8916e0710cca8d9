import pytest

from convlift.runtime import session_settings
from convlift.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.planted_data import generate_tables_with_signal
from tests.support import (
    LARGE_TABLE_SETTINGS,
    create_local_session,
    get_test_data_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), **generate_tables_with_signal()
    )


@pytest.fixture(scope="session")
def planted_store(spark, tmp_path_factory):
    """Return a store shared by all jobs that use ``planted_data``, so features are built only once."""
    return Store(spark, str(tmp_path_factory.mktemp("planted_store")))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
