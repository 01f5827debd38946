import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from epiloom.session import build_session
from epiloom.sources.versions import VersionStore
from epiloom.sources.warehouse import Warehouse
from tests.comparing import get_scanned_tables
from tests.feeds import generate_dirty_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """The folder that holds the sample feeds at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), **generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scans(spark, monkeypatch, settings):
    """Run a job and count scans per feed or table across its Parquet writes and collects."""
    dataframe_cls = type(spark.range(0))
    scanned_tables = []
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record_scans_and_write(writer, *args, **kwargs):
        scanned_tables.extend(get_scanned_tables(writer._df))
        original_write(writer, *args, **kwargs)

    def record_scans_and_collect(df):
        scanned_tables.extend(get_scanned_tables(df))
        return original_collect(df)

    def count_scans(job, *args) -> Counter:
        scanned_tables.clear()
        with monkeypatch.context() as patcher:
            patcher.setattr(DataFrameWriter, "parquet", record_scans_and_write)
            patcher.setattr(dataframe_cls, "collect", record_scans_and_collect)
            job(*args)
        return Counter(scanned_tables)

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return count_scans


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Fail the next write to a given table after writing its files but before publishing them."""
    original_publish = VersionStore.publish

    def inject_failure(table: str) -> None:
        def publish_or_fail(store, name, **metadata):
            if store.path.endswith("/" + table.replace(".", "/")):
                monkeypatch.setattr(VersionStore, "publish", original_publish)
                raise SimulatedJobFailure(table)
            return original_publish(store, name, **metadata)

        monkeypatch.setattr(VersionStore, "publish", publish_or_fail)

    return inject_failure
