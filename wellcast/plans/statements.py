"""Loader for the SQL query equivalent to each job."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_job_sql(job: Callable) -> str | None:
    """Return the DuckDB query from the file named after the job, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
