"""Registry of all queries that run on a snapshot, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as reports
from tallyhouse.models import queries as models
from tallyhouse.operators import queries as steps
from tallyhouse.plans import queries as jobs
from tallyhouse.quality import queries as audits
from tallyhouse.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (jobs, steps, audits, reports, models, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
