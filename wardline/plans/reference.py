"""Reference SQL: DuckDB statements that state what some jobs return.

Each ``<name>.sql`` file beside the job code computes the same rows as the job
of that name over views named after the input tables. They document the
semantics and are used to check the Spark jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
