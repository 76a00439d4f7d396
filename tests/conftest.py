import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.session import build_session
from closebell.sources.lake import Lake
from closebell.sources.tables import TABLE_SCHEMAS, TableCatalog
from tests.awkward import build_edge_case_tables
from tests.builders import write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> TableCatalog:
    """Return a catalog of the sample tables, which cover about 150 tickers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample exports")
    return TableCatalog(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TableCatalog:
    """Return a catalog of small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_table(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return TableCatalog(spark, str(data_dir))


@pytest.fixture(scope="session")
def empty(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TableCatalog:
    """Return a catalog of empty tables, each stored as a directory rather than a single file."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet" / "part-0.parquet", [], schema)
    return TableCatalog(spark, str(data_dir))
