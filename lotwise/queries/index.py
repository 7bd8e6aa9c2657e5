"""Registry of built-in queries, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwise.queries import (
    audits,
    bidders,
    bidding,
    campaign,
    catalog,
    clearance,
    history,
    listings,
    markets,
    models,
    settlement,
    siting,
    storage,
    streams,
    traffic,
)

_QUERY_MODULES = (
    storage,
    catalog,
    listings,
    bidding,
    settlement,
    history,
    campaign,
    streams,
    audits,
    siting,
    markets,
    clearance,
    bidders,
    traffic,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' functions whose first parameters are ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
