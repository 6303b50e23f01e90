"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genotally.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session that retries a failed task once, to mimic task retries on a cluster."""
    settings = {
        "spark.driver.memory": "8g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder containing the sample studies."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_study(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A folder containing the edge-case tables from `odd_tables`."""
    folder = tmp_path_factory.mktemp("odd study")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["odd", "sample"])
def study(request: pytest.FixtureRequest, odd_study: str, test_data: Path) -> str:
    """A study folder, parametrized over the edge-case study and the smallest sample study."""
    return odd_study if request.param == "odd" else str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """A factory for DataFrames from a DDL schema and tuples or dicts; missing keys become null."""

    def build(schema: str, rows: list) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return build


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through large-input code paths: no broadcasts, many splits and spans."""
    settings = {
        "spark.genotally.broadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.openCostInBytes": "1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
