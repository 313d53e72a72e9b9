import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlab-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("cohortlab-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cohortlab-case-")
