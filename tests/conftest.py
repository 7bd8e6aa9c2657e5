from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lotwise.operators.lifetimes import MAX_SEARCHED_CLOSES_SETTING
from lotwise.plans.ordered import TASK_ROWS_SETTING
from lotwise.session import build_session
from lotwise.sources.tables import Tables
from tests.building import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("lotwise-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with ties, boundary values, nulls and orphaned foreign keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Factory that writes each table's rows to a temporary directory and opens it. Other data tables are empty."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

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


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force small tables through the code paths for hot keys, many auction closes and multiple Arrow batches."""
    configure(
        {
            TASK_ROWS_SETTING: 4,
            MAX_SEARCHED_CLOSES_SETTING: 2,
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
