"""Helpers for submitting concurrent Spark jobs and shipping code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Waits for all actions and returns their results in argument order. If any fail, raises the
    first exception in that order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors don't need the modules installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
