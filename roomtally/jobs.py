"""Job discovery. Jobs are public functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from roomtally import learning, plans, reports, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming, reports, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _get_parameter_names(func)[:2] == ["spark", "data_dir"]
    }


def manages_output_tables(job: Job) -> bool:
    """Check whether the job manages its own tables at the location given by ``output``."""
    return "output" in _get_parameter_names(job)


def get_job_defaults(job: Job) -> dict[str, Any]:
    """Return the defaults for job-specific parameters, such as the date to refresh."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {param.name: param.default for param in parameters if param.name != "output"}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def _get_parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)
