"""Helpers that control the query plan without changing the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions referenced by later filters and joins. Catalyst pushes a
    filter below a projection by inlining the projected expressions, which would parse the same
    text several times. It does not inline expressions through a generator.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(fields)))
