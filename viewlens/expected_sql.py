"""SQL statements of the queries whose answer is fully defined.

Each ``<query>.sql`` file sits beside the module that defines the query. It states the
query's result in plain DuckDB SQL over views named after the tables, as an independent
check of the Spark implementation.
"""

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "plans", _HERE / "streaming")


def expected_sql_names() -> list[str]:
    """Names of the queries that have an SQL statement of their answer."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The SQL statement of one query's answer."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)
