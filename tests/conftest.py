import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hangarlake.session import build_session
from tests import odd_rows
from tests.lakes import write_lake

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a large UTC offset to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_lake() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture
def empty_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a lake of empty tables that a test can append rows to."""
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
