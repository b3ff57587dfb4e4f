"""Maximum rows, top-N rows and running totals for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from gridgauge.storage.workspace import materialize


def greatest_row(
    rows: DataFrame, keys: Sequence[str], ranked_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest ``ranked_by`` tuple per key, with any aggregates. Nulls sort lowest.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*ranked_by)).alias("_winner"), *agg_exprs
    )
    return max_rows.select(*keys, "_winner.*", *aggregates)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups are pruned early.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` for each column in ``sum_cols``.

    Rows are range-partitioned evenly, regardless of group sizes. Each partition is summed
    independently and then offset by the totals of the preceding partitions. Keys must be
    non-null and summed values non-negative.
    """
    partition_keys = [*keys, "_range"]
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partition_window = Window.partitionBy(partition_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    # Each action resamples the range bounds, so both uses below must read one materialized result.
    local_sums = materialize(
        partitioned.withColumns(
            {f"_within_{name}": F.sum(name).over(running_window) for name in sum_cols}
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = local_sums.groupBy(partition_keys).agg(
        *(F.max(f"_within_{name}").alias(name) for name in sum_cols)
    )
    offsets = partition_totals.select(
        *partition_keys,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sum_cols),
    )
    running_totals = {
        f"running_{name}": col(f"_before_{name}") + col(f"_within_{name}")
        for name in sum_cols
    }
    total_cols = [f"total_{name}" for name in sum_cols]
    joined = local_sums.join(offsets, partition_keys).withColumns(running_totals)
    return joined.select(*rows.columns, *running_totals, *total_cols)
