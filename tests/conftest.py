import os
from pathlib import Path

import pytest

from shelfgauge.operators import sizing
from shelfgauge.session import build_session
from shelfgauge.sources.store import Store
from tests.support import messy
from tests.support.answers import QueryResults
from tests.support.builders import TableFolder
from tests.support.settings import configured

# Force operators to use their large-input plans, and keep rows spread over many partitions.
LARGE_INPUT_CONF = {
    sizing.TRIVIAL_BYTES.setting: -1,
    sizing.DIRECT_QUANTILE_BYTES.setting: -1,
    sizing.ROWS_PER_TASK.setting: 3,
    sizing.VALUES_PER_ROW.setting: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path):
    """Return a folder in which every table exists and is empty until the test adds rows."""
    return TableFolder(spark, tmp_path / "tables")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def large_input_plans(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def small_write_tasks(spark):
    """Force large-input writes with tiny partitions, so a few thousand rows span several tasks."""
    conf = {
        sizing.TRIVIAL_BYTES.setting: 1024,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["small-input", "large-input"])
def either_plan(request):
    """Run a test once with small-input plans and once with large-input plans."""
    if request.param == "large-input":
        request.getfixturevalue("large_input_plans")


@pytest.fixture(scope="session")
def generated(spark, tmp_path_factory):
    """Generate two table folders: one with edge-case rows and one with empty tables."""
    root = tmp_path_factory.mktemp("generated")
    folders = {name: TableFolder(spark, root / name) for name in ("messy", "empty")}
    messy.write_input_tables(
        folders["messy"], seed=int(os.environ.get("MESSY_SEED", "1"))
    )
    return folders


@pytest.fixture(
    scope="session", params=["sample", "messy", "messy-as-large-input", "empty"]
)
def answers(request, spark, data_dir, generated):
    """Return each dataset's results for the queries in the selected tests' ``name`` parameter."""
    dataset, _, as_large_input = request.param.partition("-")
    path = str(data_dir / "sf0.01") if dataset == "sample" else generated[dataset].root
    dependent_tests = (
        test for test in request.session.items if "answers" in test.fixturenames
    )
    query_names = sorted(
        {test.callspec.params["name"] for test in dependent_tests}, reverse=True
    )
    with configured(spark, LARGE_INPUT_CONF if as_large_input else {}):
        return QueryResults(spark, path, query_names)
