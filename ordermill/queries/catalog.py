"""Registry of all queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.queries import (
    audits,
    changes,
    customers,
    dashboard,
    delivery,
    endpoints,
    loads,
    models,
    sales,
    scans,
    steps,
    tables,
)

_QUERY_MODULES = (
    tables,
    loads,
    dashboard,
    endpoints,
    scans,
    audits,
    changes,
    sales,
    customers,
    delivery,
    models,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if getattr(member, "is_query", False)
}
