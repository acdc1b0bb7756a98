"""End-to-end analyses: each query reads raw tables from a data folder and
returns a DataFrame. SQL files under ``sql/`` state, in DuckDB's dialect, what
some of these queries return, and serve as independent checks."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
