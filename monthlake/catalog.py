"""Registry of queries by name. Each is a public function of a ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from monthlake.collector import queries as collector
from monthlake.compute import queries as compute
from monthlake.costs import queries as costs
from monthlake.export import queries as export
from monthlake.lake import queries as lake
from monthlake.models import queries as models
from monthlake.plans import queries as plans

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, export, lake, collector, costs, compute, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
