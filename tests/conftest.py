import os

import pytest

from rostervault.operators import skew
from rostervault.session import build_session
from rostervault.sources.tables import Table
from rostervault.sources.warehouse import Warehouse
from tests.datasets import generate_messy_tables, make_example_tables, write_dataset
from tests.support import SimulatedCrash


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def example_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("example"), **make_example_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force small inputs through the hot-key and non-broadcast join code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate a crash on the n-th publish to a table, leaving the written files behind."""
    original_publish = Table._publish

    def inject_crash(
        table_name: str, occurrence: int = 1, after_publishing: bool = False
    ):
        publish_calls = []

        def publish_or_crash(table, *args):
            publish_calls.append(table.spec.name)
            should_crash = (
                table.spec.name == table_name
                and publish_calls.count(table_name) == occurrence
            )
            if after_publishing or not should_crash:
                original_publish(table, *args)
            if should_crash:
                raise SimulatedCrash(table_name)

        monkeypatch.setattr(Table, "_publish", publish_or_crash)

    return inject_crash
