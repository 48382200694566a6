"""Serialization support for shipping the library's Python task functions to executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
