import os

import pytest

from readloom.schemas import TABLES
from readloom.session import build_session
from tests.awkward import EdgeCaseTables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    builder = EdgeCaseTables()
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **{name: getattr(builder, name)() for name in TABLES},
    )


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test. Keys omit the "spark.sql." prefix."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            spark.conf.set(f"spark.sql.{key}", value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(f"spark.sql.{key}")


@pytest.fixture
def like_a_cluster(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    configure(
        {
            "adaptive.coalescePartitions.enabled": "false",
            "autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def many_small_stages(configure):
    """Reduce query compilation and task scheduling overhead, which dominates tests that chain jobs on small inputs."""
    configure(
        {
            "shuffle.partitions": "2",
            "codegen.wholeStage": "false",
            "constraintPropagation.enabled": "false",
        }
    )
