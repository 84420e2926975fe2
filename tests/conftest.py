import os
import uuid
from pathlib import Path

import pytest

from clerkwork.session import build_session, temporary_settings
from clerkwork.sources.database import SETTINGS_PREFIX, Database
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "clerkwork tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Provide the smallest dataset that is large enough for model training."""
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request, data_root):
    """Parametrize over a small dataset and a variant with many nulls, duplicate rows and duplicate keys."""
    data_dir = data_root / request.param
    if not data_dir.is_dir():
        pytest.skip(f"there is no folder {data_dir}")
    return Tables(data_dir)


@pytest.fixture
def folder(tmp_path):
    """Return a factory for paths in the test's temporary directory, e.g. ``folder('inbox')``."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def database(spark):
    """Provide an in-memory Derby database, embedded in the test JVM and configured as 'test'."""
    settings = {
        f"{SETTINGS_PREFIX}.test.url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    }
    with temporary_settings(spark, settings):
        yield Database.from_settings(spark, "test")
