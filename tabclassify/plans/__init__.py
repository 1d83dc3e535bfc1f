"""Jobs: each reads the input tables from a folder and returns a DataFrame.

``reference_sql(name)`` gives, where one exists, an SQL statement of the same
result in DuckDB's dialect over the same tables, used by the tests as an
independent statement of what the job must return.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
