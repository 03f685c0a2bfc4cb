"""Discovery of predefined queries and their SQL definitions by name.

A ``.sql`` file named after a query provides an independent reference implementation in DuckDB SQL.
In these files, a ``{{name}}`` placeholder expands to another definition as a subquery.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from sprintlake import plans


def _list_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in _list_packages()]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the expanded SQL definitions by query name, ready to run against views named after the tables."""
    statements = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _list_packages()
        for entry in files(package).iterdir()
        if entry.name.endswith(".sql")
    }

    def expand_placeholders(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"({expand_placeholders(match[1])})",
            statements[name],
        )

    return {name: expand_placeholders(name) for name in sorted(statements)}
