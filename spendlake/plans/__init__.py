"""Named queries. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries bind the operators, models and jobs to the tables in a data directory. A query that needs
stores rebuilds them in the shared scratch directory and returns the data read back from them.

For queries with a single correct result, `sql/<name>.sql` holds a DuckDB reference implementation,
written for clarity rather than scale, that the tests compare the query against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL = files(__name__) / "sql"


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, which expects views named after the input tables."""
    return expand_sql((_SQL / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Recursively replace each `$<name>` placeholder with the shared fragment `sql/_<name>.sql`."""
    fragments = {
        entry.name.removeprefix("_")
        .removesuffix(".sql"): entry.read_text(encoding="utf-8")
        .strip()
        for entry in _SQL.iterdir()
        if entry.name.startswith("_")
    }
    expanded = Template(statement).safe_substitute(fragments)
    return statement if expanded == statement else expand_sql(expanded)
