from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duewatch.jobs import JOBS
from duewatch.scale.skew import HEAVY_ROWS_SETTING
from duewatch.session import build_session
from duewatch.sources.webhook import URL_ENV_VAR
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale query plans on small tables and uses a time zone with DST.

    Automatic broadcast joins and AQE partition coalescing are disabled, and the hot-key threshold is only a few rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(HEAVY_ROWS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def expect(spark: SparkSession, tmp_path: Path) -> Callable[..., None]:
    """Return a helper that runs a job on the given input tables and asserts its exact output rows."""

    def assert_job_output(
        job_name: str, expected_rows: list[tuple], **tables: list[dict]
    ) -> None:
        assert_same_rows(
            JOBS[job_name](spark, write_tables(tmp_path / job_name, **tables)),
            expected_rows,
        )

    return assert_job_output


@pytest.fixture(autouse=True)
def no_real_endpoint(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
