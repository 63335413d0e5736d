"""Reference SQL (DuckDB, over the tables as views under their names) for
the jobs whose result SQL can state, keyed by job name."""

from __future__ import annotations

from importlib import resources

from cartlens.plans import mining_sql, recommend_sql

_SQL_FOLDER = "sql"


def sql_files() -> dict[str, str]:
    folder = resources.files("cartlens.plans").joinpath(_SQL_FOLDER)
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def all_sql() -> dict[str, str]:
    out = sql_files()
    for module in (mining_sql, recommend_sql):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[:-4].lower()] = getattr(module, name)
    return out
