"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from wellcast.plans.cleaning import records
from wellcast.plans.features import encoding
from wellcast.plans.ingest import delivery, field_files, labelling, revisits
from wellcast.plans.profiling import columns, places, status
from wellcast.plans.scoring import diagnostics, predictions
from wellcast.plans.training import (
    early_stopping,
    linear,
    location,
    selection,
    serving,
    single_trees,
    study,
    submissions,
    tuning,
)
from wellcast.streaming import monitors, reports, upserts


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


TOPICS = {
    "ingest": discover_jobs(delivery, field_files, labelling, revisits),
    "cleaning": discover_jobs(records),
    "profiling": discover_jobs(columns, status, places),
    "features": discover_jobs(encoding),
    "scoring": discover_jobs(predictions, diagnostics),
    "training": discover_jobs(
        submissions,
        linear,
        single_trees,
        location,
        selection,
        early_stopping,
        tuning,
        serving,
        study,
    ),
    "streaming": discover_jobs(reports, monitors, upserts),
}
JOBS = {name: job for jobs in TOPICS.values() for name, job in jobs.items()}


def get_job_options(job: Callable) -> dict[str, int | float | str | tuple]:
    """Return a job's configurable int, float, str and tuple parameters with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if type(default) in (int, float, str, tuple)
    }
