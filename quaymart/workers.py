"""Serializes the modules that Python workers need so they ship with each task."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_modules_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so that executors do not need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
