"""Reference SQL for the analyses, in DuckDB's dialect.

Each ``sql/<name>.sql`` file states, as plain SQL over the raw tables
registered under their own names, what the analysis of the same name in
:mod:`dabba.jobs` returns.  They serve as an independent check of the Spark
plans; they are not used to compute anything.
"""

from __future__ import annotations

from importlib import resources


def _sql_dir():
    return resources.files("dabba.plans").joinpath("sql")


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in _sql_dir().iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return _sql_dir().joinpath(f"{name}.sql").read_text()
