"""Iterative proportional fitting of a sparse two-way table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    octet_length,
    zeroifnull,
)

from gridgauge.operators.joins import BROADCAST_LIMIT_BYTES, splittable_join
from gridgauge.storage.workspace import materialize

# Estimated size of a factor table row, excluding its key.
_ROW_BYTES = 32


def fit_to_margins(
    cells: DataFrame,
    margins: Mapping[str, str],
    num_iterations: int,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add an ``amount`` to each cell, initialized to 1 and scaled to both margins per iteration.

    ``margins`` maps each of the two string key columns, in scaling order, to the column that
    holds its positive marginal total. An amount is always the product of one scaling factor per
    key, so iterations only compute factors, using sums that spread a hot key across many tasks.
    """
    if num_iterations < 1:
        raise ValueError("Fitting takes at least one pass.")
    first_key, second_key = margins
    cells = materialize(cells)
    # A key's factor table has the same size in every iteration, so estimate it once.
    size_exprs = (
        count_distinct(key) * (F.max(octet_length(key)) + _ROW_BYTES) for key in margins
    )
    size_bytes = dict(zip(margins, cells.agg(*map(zeroifnull, size_exprs)).first()))

    def compute_factors(key: str, weighted: DataFrame) -> DataFrame:
        return weighted.groupBy(key).agg(
            (F.max(margins[key]) / F.sum("_factor")).alias("_factor")
        )

    def join_factors(df: DataFrame, key: str, factors: DataFrame) -> DataFrame:
        if size_bytes[key] <= broadcast_limit_bytes:
            return df.join(broadcast(factors), key)
        return splittable_join(df, factors, [key])

    weighted = cells.withColumn("_factor", lit(1.0))
    for _ in range(num_iterations):
        first_factors = materialize(compute_factors(first_key, weighted))
        weighted = join_factors(
            cells,
            second_key,
            compute_factors(second_key, join_factors(cells, first_key, first_factors)),
        )

    scaled = join_factors(weighted, first_key, first_factors.toDF(first_key, "_other"))
    return scaled.select(
        *cells.columns, (col("_factor") * col("_other")).alias("amount")
    )
