from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from monthbook.session import TUNING_CONFIG
from monthbook.sources.inputs import Inputs
from monthbook.sources.outputs import Outputs
from tests import support
from tests.awkward import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    test_config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TUNING_CONFIG | test_config)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return support.sample_data_dir("0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Write input tables from the given rows and return their directory. Each call overwrites the tables."""
    return lambda **rows: support.write_tables(tmp_path / "tables", **rows)


@pytest.fixture
def inputs_of(spark, tables):
    return lambda rules=None, **rows: Inputs(spark, tables(**rows), rules)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "output")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and rows. Pass scalars as rows for a single-column schema."""
    return lambda schema, *rows: support.make_df(spark, schema, rows)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_config = {}

    def set_config(name: str, value: str) -> None:
        original_config.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_config.items():
        spark.conf.set(name, value)
