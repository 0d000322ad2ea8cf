"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kith.plans.communities import queries as communities
from kith.plans.demographics import queries as demographics
from kith.plans.estimates import queries as estimates
from kith.plans.ingest import queries as ingest
from kith.plans.learning import queries as learning
from kith.plans.links import queries as links
from kith.plans.pairs import queries as pairs
from kith.plans.reports import queries as reports
from kith.plans.structure import queries as structure
from kith.plans.traversal import queries as traversal
from kith.plans.upkeep import queries as upkeep
from kith.streaming import queries as streaming

_MODULES = (
    reports,
    ingest,
    links,
    upkeep,
    pairs,
    structure,
    demographics,
    traversal,
    communities,
    estimates,
    learning,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
