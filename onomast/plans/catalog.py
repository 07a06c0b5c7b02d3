"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from onomast.plans import (
    analytics,
    charts,
    cleaning,
    estimates,
    files,
    quality,
    runs,
    scraping,
    service,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        runs,
        files,
        scraping,
        cleaning,
        quality,
        analytics,
        charts,
        service,
        estimates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
