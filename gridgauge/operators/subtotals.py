"""Grouping-set helpers. A null key marks a subtotal over all values of that key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import isnotnull, when


def group_with_subtotal(df: DataFrame, keys: Sequence[str], over: str) -> GroupedData:
    """Group by ``keys`` and ``over``, and also by ``keys`` alone. ``over`` must not be null."""
    return df.groupingSets([[*keys, over], list(keys)], *keys, over)


def level_name(first_key: str, second_key: str, labels: Sequence[str]) -> Column:
    """Label the aggregation ``level`` by which keys are non-null: both, first, second, neither."""
    both, first_only, second_only, neither = labels
    return (
        when(isnotnull(first_key) & isnotnull(second_key), both)
        .when(isnotnull(first_key), first_only)
        .when(isnotnull(second_key), second_only)
        .otherwise(neither)
        .alias("level")
    )
