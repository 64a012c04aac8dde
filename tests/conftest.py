import os
from pathlib import Path

import pytest

from tests.support.builders import write_tables
from tillflow import Lake, Shop, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(**{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves the sample data directory for a scale factor."""
    return lambda scale="0.01": str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def make_shop(spark, tmp_path, tmp_path_factory):
    """Return a factory that builds a `Shop` from per-table rows. All shops in a test share that test's lake."""

    def build(**tables):
        return Shop(
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), tables),
            str(tmp_path / "lake"),
        )

    return build
