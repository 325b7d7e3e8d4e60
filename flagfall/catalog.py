"""Registry of extract queries, keyed by name. Each takes a SparkSession and the extract directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import queries as analytics
from flagfall.models import queries as models
from flagfall.network import queries as network
from flagfall.plans import queries as plans
from flagfall.plans import steps
from flagfall.quality import queries as quality
from flagfall.sketches import queries as sketches

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, steps, quality, analytics, sketches, network, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
