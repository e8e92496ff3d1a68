"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftledger.plans import (
    cleaning,
    estimates,
    files,
    history,
    kpis,
    maintenance,
    master,
    quality,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        files,
        cleaning,
        master,
        kpis,
        quality,
        maintenance,
        history,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
