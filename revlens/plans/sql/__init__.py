"""DuckDB SQL stating what each job returns, one ``.sql`` file per job.

Each file reads the raw tables as views under their own names (``reviews``,
``rec_requests``, ``trend_requests``) and is used by the test suite to check
the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of the job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
