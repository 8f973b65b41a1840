from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from caseloom.operators.skew import MIN_SPLIT_ROWS_SETTING, SMALL_INPUT_SETTING
from caseloom.session import build_session
from caseloom.sources import files
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse
from tests.support import SimulatedCrash, get_executed_plan, write_source

# Force small test inputs to be planned like large tables with hot keys.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    MIN_SPLIT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest, configure) -> None:
    """Run a test twice: with default settings, and with the plans used for large, skewed input."""
    configure(LARGE_INPUT_SETTINGS if request.param == "large" else {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_source(spark: SparkSession, tmp_path_factory) -> Callable[..., Source]:
    def create_source(**collections: list[dict]) -> Source:
        return Source(
            spark, write_source(tmp_path_factory.mktemp("source"), **collections)
        )

    return create_source


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def stop_at(monkeypatch) -> Callable[..., None]:
    """Simulate one crash just before or after publishing a write whose path contains `marker`."""
    original_publish = files.publish_text

    def inject_crash(marker: str, published: bool = False) -> None:
        def publish_with_crash(spark: SparkSession, path: str, text: str) -> None:
            if published or marker not in path:
                original_publish(spark, path, text)
            if marker in path:
                monkeypatch.setattr(files, "publish_text", original_publish)
                raise SimulatedCrash(path)

        monkeypatch.setattr(files, "publish_text", publish_with_crash)

    return inject_crash
