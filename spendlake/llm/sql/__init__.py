"""Reference implementations of the queries in DuckDB SQL, written for clarity, not scale."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql`, which expects views named after the data folder's tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
