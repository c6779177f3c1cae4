"""Column expressions and small helpers the operators share."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Send module `module_name` to Python workers by value, inside each task that uses it.

    Functions that run in pandas UDFs then need no copy of this package on the executors, so
    a job works the same whether or not the package is installed there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
