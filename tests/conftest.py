import os

import pytest

from loadbay.schemas import DATASET_SCHEMAS
from loadbay.session import build_session
from loadbay.workspace import Workspace
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def usual_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_dataset(folder, tables):
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return _write_dataset(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return _write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["usual", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
