import os
from contextlib import ExitStack

import pytest

from reviewloom.session import build_session, temporary_settings
from reviewloom.sources.store import Store
from tests import builders


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame with a declared table's schema from dicts; omitted columns are null."""
    return lambda name, *rows: builders.make_df(spark, name, rows)


@pytest.fixture(scope="session")
def dictionary(spark):
    return builders.make_dictionary(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def stop_before(monkeypatch):
    """Make the next write to a table fail, simulating a job interrupted at that point."""

    def inject_failure(target_table: str) -> None:
        original_write = Store._write

        def failing_write(self, table, *args):
            if table != target_table:
                return original_write(self, table, *args)
            monkeypatch.setattr(Store, "_write", original_write)
            raise builders.Stopped(table)

        monkeypatch.setattr(Store, "_write", failing_write)

    return inject_failure
