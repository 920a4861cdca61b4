"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ipanchor import cli
from ipanchor.session import build_session
from tests.awkward import make_edge_case_rows
from tests.building import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["as_planned", "as_at_scale"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with the query plans Spark chooses for both small and large datasets."""
    if request.param == "as_at_scale":
        request.getfixturevalue("as_at_scale")


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    with configured(spark, at_scale=True):
        yield


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, medium_dir: str) -> str:
    """Return a directory containing the medium dataset plus edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_rows(), on_top_of=medium_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def command(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that runs the CLI with the shared Spark session."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture(scope="session")
def finished_run(
    tmp_path_factory: pytest.TempPathFactory, command, small_dir: str
) -> Path:
    """Return the stage directory of a default run on the small dataset. Tests must not modify it."""
    stages_dir = tmp_path_factory.mktemp("run")
    command("run", "--data", small_dir, "--stages", stages_dir)
    return stages_dir
