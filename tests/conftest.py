import contextlib
import os
import uuid

import pytest
from aislewise.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Use a time zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Start Spark outside the repository so Python workers cannot import the package from it, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """Generate synthetic rows for every input table, with injected signals and edge cases."""
    return made_up.generate_all_tables()


@pytest.fixture(scope="session")
def data_dir(spark, tables, tmp_path_factory) -> str:
    """Write ``tables`` to a temporary directory and return its path."""
    return made_up.write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def large_dimensions(monkeypatch):
    """Lower the join thresholds so small tables are not broadcast and their frequent keys count as skewed."""
    monkeypatch.setattr("aislewise.operators.joins.BROADCAST_ROWS", 10)
    monkeypatch.setattr("aislewise.operators.joins.ROWS_PER_TASK", 15)


@pytest.fixture
def jobs_of(spark):
    """Yield a function that runs an action and counts the Spark jobs it triggers."""

    def count_jobs(action) -> int:
        job_group_id = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))

    yield count_jobs
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
