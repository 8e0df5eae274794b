"""Registry of queries by name. Each query takes a session and a data directory, and returns a DataFrame.

The directory is either a platform root written by the loader and the staging job, or a plain directory containing
the nine raw tables as ``<table>.parquet``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.marts import queries as marts
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, marts, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
