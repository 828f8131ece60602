"""Job discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ridecast.plans import (
    checks,
    incremental,
    loading,
    modelling,
    profiling,
    reports,
    streams,
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in (
            loading,
            incremental,
            checks,
            profiling,
            reports,
            modelling,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
