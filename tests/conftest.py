import os
from itertools import count
from pathlib import Path

import pytest

from morrow.session import get_session
from morrow.sources.folders import Folder
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Queries on small test feeds finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of sample feeds")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_feeds(spark, tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def fail_commit(monkeypatch):
    """Return a function that makes the n-th subsequent write fail after writing its data but before committing."""

    def inject_failure(n: int) -> None:
        commit_counter = count(1)
        original_write_json = Folder.write_json

        def failing_write_json(*args):
            if next(commit_counter) == n:
                raise InterruptedError
            original_write_json(*args)

        monkeypatch.setattr(Folder, "write_json", failing_write_json)

    return inject_failure
