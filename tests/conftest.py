import os
from pathlib import Path

import pytest

from ordermill import Store, build_session
from ordermill.operators.running import SMALL_GROUP_SETTING
from tests.awkward_data import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, spark):
    """Yield the regular dataset, or the edge-case dataset with every skewed group treated as too large for one task."""
    if request.param == "awkward":
        with settings(
            spark,
            {
                SMALL_GROUP_SETTING: "0",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            },
        ):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
