import os
from pathlib import Path

import pytest

from tests.grids import Grid, make_edge_case_grid
from voltloom.session import build_session
from voltloom.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Catch time zone dependence: a large, fractional UTC offset and a DST change within the data.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_dir(spark, tmp_path) -> str:
    """Create a landing directory with five empty input tables."""
    return Grid().land(tmp_path / "landing")


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def any_landing(request, spark, data_root, tmp_path_factory) -> str:
    """Return a landing directory for each of the sample, edge-case and empty datasets."""
    if request.param == "given":
        return str(data_root / "sf0.01")
    grid = make_edge_case_grid(seed=1) if request.param == "odd" else Grid()
    return grid.land(tmp_path_factory.mktemp("landing") / request.param)
