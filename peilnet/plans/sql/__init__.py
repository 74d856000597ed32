"""DuckDB statements that state what some jobs return, over the landed tables registered as views.

They are independent statements of the same rules, kept beside the jobs as their test oracle.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text named ``name`` (the job it states)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
