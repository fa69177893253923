import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sample table folders sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Path of a sample folder under the data root; tests on a folder that is
    not there are skipped (the odd-rows copy may be absent)."""

    def resolve(name: str) -> str:
        path = os.path.join(data_root, name)
        if not os.path.isdir(path):
            pytest.skip(f"sample folder {name} is not available")
        return path

    return resolve


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scarcity-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="scarcity-test-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scarcity-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def store_root(tmp_path) -> str:
    return str(tmp_path / "store")
