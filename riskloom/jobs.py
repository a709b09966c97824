"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    anomalies,
    assessment,
    calibration,
    connections,
    external,
    extracts,
    ingestion,
    learning,
    lookback,
    monitoring,
    profiles,
    reporting,
    rule_scores,
    upkeep,
    verdicts,
)
from riskloom.streaming import alerts, clients, referrals, transactions

Job = Callable[..., DataFrame]

MODULES = (
    assessment,
    profiles,
    rule_scores,
    verdicts,
    anomalies,
    ingestion,
    extracts,
    upkeep,
    monitoring,
    connections,
    external,
    lookback,
    reporting,
    calibration,
    learning,
    transactions,
    clients,
    alerts,
    referrals,
)


def discover_jobs(module: ModuleType) -> list[Job]:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``input_dir``."""
    local_members = (
        member
        for member in vars(module).values()
        if getattr(member, "__module__", None) == module.__name__
    )
    public_functions = (
        member
        for member in local_members
        if inspect.isfunction(member) and not member.__name__.startswith("_")
    )
    return [
        job
        for job in public_functions
        if list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    ]


JOBS: dict[str, Job] = {
    job.__name__: job for module in MODULES for job in discover_jobs(module)
}
