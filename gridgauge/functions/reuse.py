"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds column expressions, per SparkContext.

    Each expression node costs several JVM calls, and a parser has hundreds of nodes.
    Only expressions are cached, never data.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args):
        return build(*args)

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
