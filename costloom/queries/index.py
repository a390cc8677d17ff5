"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from costloom.queries import (
    billing,
    drilldown,
    figures,
    ledger,
    mail,
    monthly,
    predictions,
    tenants,
    usage,
    workloads,
)

_MODULES = (
    monthly,
    workloads,
    figures,
    drilldown,
    billing,
    mail,
    usage,
    ledger,
    tenants,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
