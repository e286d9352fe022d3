import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from gaugefold.session import build_session
from gaugefold.sources.files import Folder
from gaugefold.sources.tables import Store
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """A local session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_abroad(spark):
    """A session in a time zone with DST and a half-hour offset, which must not affect results."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Input directories for a typical fleet, a small edge-case dataset and an empty dataset."""
    return {
        "typical": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def new_store(spark, tmp_path_factory):
    """A factory for stores whose input tables hold the given rows; omitted tables are empty."""
    return lambda **tables: Store(
        spark, write_tables(tmp_path_factory.mktemp("store"), **tables)
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """A context manager that fails the job just before its n-th commit, to simulate node loss."""

    @contextmanager
    def fail_at_commit(n):
        original_publish = Folder.publish
        commit_counter = count(1)

        def publish_or_fail(folder, name, new_name):
            if new_name.startswith("_commits/") and next(commit_counter) == n:
                raise OSError("stopped for the test")
            original_publish(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "publish", publish_or_fail)
            yield

    return fail_at_commit
