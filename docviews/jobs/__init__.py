"""Built-in jobs that run on a catalog data folder.

Each job has the signature ``job(spark, data_dir) -> DataFrame``, where ``data_dir`` contains the
tables in ``catalog.schemas.FOLDER_TABLES`` as ``<name>.parquet``. Jobs never modify that folder;
output is written to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules define equivalent DuckDB queries that the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    module_names = [
        f"{__name__}.{info.name}"
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
