"""Shipping task code to executors.

Executors need no copy of this package installed: functions that run inside
tasks (``mapInArrow`` bodies) are pickled by value, or the package is sent along.
"""

from __future__ import annotations

import shutil
import sys
import tempfile
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session.

    Task code then imports it by name, so what a worker process has learned
    stays with it from task to task.
    """
    context, name = spark.sparkContext, "tessera_package"
    if not any(name in file for file in context.listFiles):
        package = Path(__file__).parent
        base = Path(tempfile.mkdtemp(prefix="tessera-"), name)
        context.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))
