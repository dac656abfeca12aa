"""Expected-result SQL, in DuckDB's dialect, stating what each job returns.

Each file is named for the job whose result it computes and runs over the
input tables registered as views under their own names. The test suite
compares every job with its file.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The expected-result SQL for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of all jobs that have expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
