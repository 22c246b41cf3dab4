"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plantstack.plans import (
    capacity,
    changes,
    cleaning,
    listings,
    predictions,
    pricing,
    scrape,
    snapshots,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        scrape,
        cleaning,
        snapshots,
        capacity,
        pricing,
        listings,
        changes,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
