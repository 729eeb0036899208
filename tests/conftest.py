from pathlib import Path

import pytest

from hailyard.session import build_session
from hailyard.storage.warehouse import Warehouse
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")
