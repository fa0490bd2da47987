"""Shared pytest fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import write_edge_case_tables
from tillcast.runtime import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.hadoop.fs.viewfs.mounttable.remote.link./tests",
            tmp_path_factory.getbasetemp().as_uri(),
        )
        # The tests run many short queries, so the overhead of these features outweighs their benefit.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample retail dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path of the smallest sample dataset, which has 45 series with realistic patterns."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, Path(sample_dir))
    return str(folder)


@pytest.fixture
def remote(tmp_path_factory: pytest.TempPathFactory) -> Callable[[Path], str]:
    """Return a function that maps a temporary path to a ViewFS URI that only Spark can open."""
    return (
        lambda path: f"viewfs://remote/tests/{path.relative_to(tmp_path_factory.getbasetemp())}"
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plan_of(
    capsys: pytest.CaptureFixture, configure: Callable[[str, object], None]
) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan as text."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def kept_columns(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[list[str]]:
    """Record the columns of each DataFrame that a test checkpoints, persists or repartitions."""
    recorded_columns = []
    df_class = type(spark.range(0))

    def spy_on(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        return lambda df, *args, **kwargs: recorded_columns.append(
            df.columns
        ) or method(df, *args, **kwargs)

    for name in ("checkpoint", "persist", "repartition", "repartitionByRange"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return recorded_columns
