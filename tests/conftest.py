import os
from pathlib import Path

import pytest

from hirelake.session import local_session
from hirelake.sources.lake import Extract, Lake
from hirelake.sources.table import Table
from tests.odd_extract import write_edge_case_extract

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores=8, settings={"spark.sql.ui.retainedExecutions": "10000"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def odd(spark, odd_folder) -> Extract:
    return Extract(spark, odd_folder)


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        monkeypatch.setattr("hirelake.plans.merge.FILE_BYTES", 1000)
        monkeypatch.setattr("hirelake.spreading.SMALL_INPUT_BYTES", 0)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "a table")
