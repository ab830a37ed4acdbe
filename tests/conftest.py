"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from siteyield import ParquetWarehouse, build_session
from tests.tables import generate_edge_case_tables, write_tables

# Each Hypothesis example runs Spark jobs, so tests use a few large examples.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[..., str]:
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, outcomes: dict
) -> Callable[[Callable], None]:
    """Run a check concurrently for all cases of a parametrized test, and report this case's outcome.

    The first case runs the check with every case's parameters. Running them sequentially would
    leave most cores idle.
    """

    def run(check: Callable) -> None:
        if request.node not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        outcomes[request.node].result()

    return run


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, covering about two hundred sites."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample_dir: str, messy_dir: str, empty_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture
def warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., ParquetWarehouse]:
    """Return a factory that builds a warehouse from rows by table name. Omitted tables are empty."""
    return lambda **tables: ParquetWarehouse(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )
