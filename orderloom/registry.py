"""All ready-made queries by name: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "history",
    "reports",
    "customers",
    "monitoring",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Each query takes a session and the folder that holds the raw tables."""
    modules = [
        importlib.import_module(f"orderloom.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
