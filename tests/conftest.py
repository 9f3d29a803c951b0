"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_dirty_tables, write_delivery
from wardline.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create the shared Spark session. Its time zone starts DST at midnight to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the root path of a small delivery with many ties, boundary cases, duplicates and invalid values."""
    return write_delivery(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Provide a factory that writes rows as a new delivery and returns its root path. Omitted tables are empty."""
    delivery_ids = count()
    return lambda **tables: write_delivery(
        tmp_path / f"delivery-{next(delivery_ids)}", **tables
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
