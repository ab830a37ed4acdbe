"""Registry of predefined queries by name, with a helper to override their dates."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from siteyield.plans import (
    alerts,
    models,
    money,
    steps,
    streams,
    tables,
    visitors,
    volume,
)
from siteyield.settings import Period, yesterday

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (alerts, money, volume, visitors, tables, streams, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def build_date_arguments(
    query: Query, day: date | None = None, period: Period | None = None
) -> dict[str, date | Period | None]:
    """Build the arguments to run a query for a ``day`` or ``period``, defaulting to yesterday.

    A period query keeps its default length unless ``period`` is given. Models are trained on data
    through ``day``. Passing either to a query that always covers all days raises ``ValueError``.
    """
    last_day = day or (period.end if period else yesterday())
    parameters = inspect.signature(query).parameters
    date_values = {
        "day": last_day,
        "known_until": last_day,
        "today": last_day + timedelta(days=1),
    }
    arguments = {
        name: value for name, value in date_values.items() if name in parameters
    }
    if "period" in parameters:
        default_period = parameters["period"].default
        shifted_period = (
            Period.of(last_day).with_lookback(len(default_period.days()))
            if default_period
            else None
        )
        arguments["period"] = period or shifted_period or (day and Period.of(day))
    elif period and period.start != period.end:
        raise ValueError(f"{query.__name__} takes no period")
    if (day or period) and not arguments:
        raise ValueError(f"{query.__name__} covers all days")
    return arguments
