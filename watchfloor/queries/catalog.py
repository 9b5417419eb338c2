"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchfloor.queries import anomalies, dashboard, features, history, ingest, rules

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingest, features, history, rules, anomalies, dashboard)
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and not name.startswith("_")
}
