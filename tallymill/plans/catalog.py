"""Registry of all queries that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.plans.deliveries import queries as deliveries
from tallymill.plans.freight import queries as freight
from tallymill.plans.orders import queries as orders
from tallymill.plans.sessions import queries as sessions
from tallymill.plans.survey import queries as survey
from tallymill.plans.weather import queries as weather
from tallymill.streaming import queries as streams


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name, in definition order."""
    return {
        name: member
        for module in (weather, orders, freight, survey, sessions, deliveries, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
