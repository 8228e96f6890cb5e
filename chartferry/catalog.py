"""Catalog of dry-run jobs that need only an export, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

DryRunJob = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "audits discovery documents learning matching plans previews repairs sources streaming".split()


def discover_dry_run_jobs() -> dict[str, DryRunJob]:
    """Find the public functions that take ``(spark, export_dir)`` and return a DataFrame."""
    packages = [import_module(f"chartferry.{name}") for name in _PACKAGES]
    modules = [
        import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_dry_run_job(function)
    }


def _is_dry_run_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_export = list(signature.parameters)[:2] == ["spark", "export_dir"]
    return takes_export and signature.return_annotation is DataFrame
