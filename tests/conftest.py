import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_report_df
from tallyhouse.session import build_session, temporary_settings
from tests.comparison import open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone that observes DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The test jobs are too short for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the captured tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tables(data_dir):
    return open_tables(data_dir)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples (scalars for a single column)."""

    def create_df(schema: str, rows: list) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        tuples = [(row,) for row in rows] if len(columns) == 1 else rows
        return create_report_df(
            spark, [dict(zip(columns, row, strict=True)) for row in tuples], schema
        )

    return create_df


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, spark_conf):
        yield
