"""Discovery of built-in queries and their reference SQL.

The reference SQL uses the DuckDB dialect and reads views named after the input tables. It is kept simple and written
independently of the Spark code, and the tests compare each query against it. ``-- uses: a, b`` declares dependencies
on other statements, and ``-- swaps: a for b`` makes all of them read ``b`` wherever they reference ``a``.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerloom import queries

USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
SWAPS_PATTERN = re.compile(r"^-- swaps: (\w+) for (\w+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries keyed by name and ordered by subject area."""
    return {
        name: function
        for package in _import_query_packages()
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has reference SQL."""
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _import_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: _inline_dependencies(name, statements)
        for name in discover_queries()
        if name in statements
    }


def _import_query_packages() -> list[ModuleType]:
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return [import_module(module.name) for module in modules if module.ispkg]


def _inline_dependencies(name: str, statements: dict[str, str]) -> str:
    statements = statements | {
        old: statements[new] for old, new in SWAPS_PATTERN.findall(statements[name])
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for line in USES_PATTERN.findall(statements[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
