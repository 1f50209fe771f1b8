"""DuckDB SQL that states what a query returns, kept beside the query's code
as ``{name}.sql``. Tests run it over the same Parquet tables, registered as
views under their table names, and compare it with the Spark result."""

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql(name: str) -> str:
    found = sorted(_ROOT.rglob(f"{name}.sql"))
    if not found:
        raise KeyError(name)
    return found[0].read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
