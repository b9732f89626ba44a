"""Query registry for the CLI and other callers that run queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from songshelf.plans import (
    audits,
    authorities,
    curation,
    edits,
    exports,
    loading,
    replies,
    reports,
    runs,
    searches,
    sheets,
    storage,
    streams,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    sheets,
    authorities,
    loading,
    runs,
    replies,
    exports,
    searches,
    edits,
    storage,
    audits,
    reports,
    curation,
    streams,
)


def get_query_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it is not defined."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
