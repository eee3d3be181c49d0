"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from reviewloom.plans import (
    browse,
    clouds,
    ingest,
    maintenance,
    models,
    streams,
    text,
    writing,
)

QUERY_MODULES = (ingest, text, clouds, browse, maintenance, writing, streams, models)


def collect_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
