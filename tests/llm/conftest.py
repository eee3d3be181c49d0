from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from reviewloom.llm import line_dedup


@pytest.fixture
def no_fingerprints(monkeypatch):
    """Return a context manager that disables winnowing, to show which removals depend on it."""
    original = line_dedup._fingerprints

    @contextmanager
    def disable_fingerprints():
        with monkeypatch.context() as patch:
            patch.setattr(
                line_dedup,
                "_fingerprints",
                lambda *args: F.slice(original(*args), 1, 0),
            )
            yield

    return disable_fingerprints
