"""The ready-made queries: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starcast.evaluation import queries as evaluation
from starcast.features import queries as features
from starcast.models import queries as models
from starcast.plans import queries as plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query, by name."""
    return collect_queries(plans, features, models, evaluation)


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that ``modules`` define, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
