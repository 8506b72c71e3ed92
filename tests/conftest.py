import os
import time
import uuid
from pathlib import Path

import pytest

from skyledger.session import build_session

# collect() returns timestamps in the process time zone, and test timestamps are written in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def target(tmp_path) -> str:
    """Return a warehouse or sink path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM (no server needed)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
