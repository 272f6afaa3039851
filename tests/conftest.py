import os
from contextlib import contextmanager

import pytest

from playshelf.session import build_session
from playshelf.storage.folders import Folder
from playshelf.storage.tables import CommittedFolder
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a time zone with DST to catch code that treats timezone-naive timestamps as instants.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic, moderately sized tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with ties, duplicates, boundary values and malformed text."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables()
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before the n-th commit and expects the block to fail."""

    @contextmanager
    def fail_at_commit(n: int):
        original_commit = CommittedFolder._commit
        attempts = []

        def commit_or_fail(self, parts, metadata):
            attempts.append(self)
            if len(attempts) >= n:
                raise RuntimeError("stopped by the test")
            return original_commit(self, parts, metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommittedFolder, "_commit", commit_or_fail)
            yield

    return fail_at_commit
