import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rowsteward import settings
from rowsteward.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_input_tables, split_into_batches


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    for batch in split_into_batches(make_edge_case_tables(seed=1), 3):
        write_input_tables(input_dir, **batch)
    return str(input_dir)


@pytest.fixture
def inputs(tmp_path) -> str:
    return str(tmp_path / "in")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tune(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(tune) -> None:
    """Force small tables through the code paths for large, skewed inputs."""
    tune(settings.SMALL_INPUT_BYTES.key, -1)
    tune(settings.BROADCAST_BYTES.key, 0)
    tune(settings.MIN_SLICE_ROWS.key, 1)
    tune("spark.sql.autoBroadcastJoinThreshold", 0)
