"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample exports."""

import os
from pathlib import Path

import pytest

from quotelake.session import build_session
from quotelake.sources.lake import Lake
from tests.odd_export import generate_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def export_dir():
    """Return the path to the sample export."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_export_dir(spark, tmp_path_factory):
    """Write a small export of edge cases and return its path."""
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lake whose path requires URI escaping."""
    return Lake(spark, str(tmp_path / "the lake+é"))
