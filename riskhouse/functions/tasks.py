"""Shipping Python code that runs inside tasks."""

from __future__ import annotations

import types


def ship_with_tasks(*modules: types.ModuleType) -> None:
    """Serialize these modules' functions by value into the tasks that call them.

    Python workers then need only NumPy, pandas and PyArrow, not this package.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
