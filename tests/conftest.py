"""Shared Spark session and test data fixtures."""

import os
from itertools import takewhile
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from onomast.operators import frames
from onomast.session import build_session
from tests import odd_data
from tests.builders import write_tables

# Each example is a batch of rows that triggers a Spark job, so limit the examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Allow tests to override the checkpoint directory at runtime.
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write a small dataset of mostly edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes rows to a new data folder. Omitted tables get default rows or are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small data is shuffled like large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def nothing_is_small(like_a_cluster, monkeypatch):
    """Force the large-table code path wherever a small table would be broadcast."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its Spark jobs read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    def count_input_records(action):
        last_stage_id = next(iter_stages()).stageId()
        action()
        return sum(
            stage.inputRecords()
            for stage in takewhile(
                lambda stage: stage.stageId() > last_stage_id, iter_stages()
            )
        )

    return count_input_records
