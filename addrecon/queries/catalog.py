"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from addrecon.queries import exceptions, history, quality, runs, service, steps, streams

#: All public functions defined in the query modules.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (runs, steps, service, exceptions, quality, history, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
