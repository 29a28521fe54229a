"""Reference answers in DuckDB SQL, written independently of the Spark plans.

Each ``sql/<query>.sql`` file continues the shared staging ``WITH`` clause of
``sql/staging_prefix.sql``; raw extracts are views named after the tables.
Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("baobab.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("baobab.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "staging_prefix.sql")


def staging_prefix() -> str:
    """The shared staging ``WITH`` clause that every reference query continues."""
    return _read("staging_prefix.sql")


def reference_sql(query: str) -> str:
    """The full DuckDB statement that computes ``query``."""
    return _read("staging_prefix.sql") + "\n" + _read(f"{query}.sql")
