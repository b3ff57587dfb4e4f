"""Aggregation by a nearly unique key, with bounded task sizes.

A standard aggregation sorts or hashes each entire input split before the shuffle. For such a key
this barely reduces the data, and a split of well-compressed Parquet holds many millions of rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from gridgauge.functions.statistics import sum_or_zero

PrepareFn = Callable[[DataFrame], DataFrame]
ReduceFn = Callable[[DataFrame, Sequence[str]], DataFrame]

ROWS_PER_TASK = 1_000_000

_SAMPLED_PER_TASK = 1000
_TASK_COLUMN = "_task"


def reduce_by_key(
    source: DataFrame,
    keys: Sequence[str],
    reduce: ReduceFn,
    prepare: PrepareFn | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute ``reduce(prepare(source), keys)`` with about ``ROWS_PER_TASK`` rows per task.

    ``prepare`` must be a row-wise transform, and ``reduce`` must group by the columns it is given.
    Rows are shuffled once and then reduced; only hot keys, which would fill over half a task, are
    pre-aggregated map-side. Hot keys and the task count are estimated from a sample, which affects
    partitioning but never the result.

    ``together`` lists low-cardinality keys, such as the month. The results for each value are
    co-located in as few tasks as needed, ready for a write partitioned by those keys.
    """
    prepare = prepare or (lambda rows: rows)
    rows = prepare(source)
    key = xxhash64(*keys)
    part = xxhash64(lit(0), *together)
    fraction, loads = min(1.0, _SAMPLED_PER_TASK / ROWS_PER_TASK), []
    if source.count() > ROWS_PER_TASK:
        sample = prepare(source.sample(fraction, seed=0))
        loads = _estimate_partition_loads(
            sample, part, key, fraction * ROWS_PER_TASK / 2
        ).collect()
    hot_keys = [hot_key for load in loads for hot_key in load.hot_keys]
    num_tasks = sum(load.other_rows for load in loads) / fraction / ROWS_PER_TASK
    if num_tasks <= 1 and not hot_keys:
        return _pre_aggregate(rows, keys, reduce, together)

    parallelism = source.sparkSession.sparkContext.defaultParallelism
    num_tasks = parallelism * max(1, math.ceil(num_tasks / parallelism))
    task_id = _task(
        part, key, {load.part: max(1, load.other_rows) for load in loads}, num_tasks
    )
    non_skewed = rows.filter(~key.isin(hot_keys)) if hot_keys else rows
    partitioned = non_skewed.withColumn(_TASK_COLUMN, task_id).repartitionById(
        num_tasks, _TASK_COLUMN
    )
    # The key determines the task ID, so grouping by both keeps the same groups and avoids a shuffle.
    reduced = reduce(partitioned, [*keys, _TASK_COLUMN]).drop(_TASK_COLUMN)
    if not hot_keys:
        return reduced
    return reduced.union(
        _pre_aggregate(rows.filter(key.isin(hot_keys)), keys, reduce, together)
    )


def _pre_aggregate(
    rows: DataFrame, keys: Sequence[str], reduce: ReduceFn, together: Sequence[str]
) -> DataFrame:
    reduced = reduce(rows, keys)
    return reduced.hint("rebalance", *together) if together else reduced


def _estimate_partition_loads(
    sample: DataFrame, part: Column, key: Column, hot_key_threshold: float
) -> DataFrame:
    """Return the ``hot_keys`` and the count of ``other_rows`` for each ``part`` in the sample."""
    counts = sample.groupBy(part.alias("part"), key.alias("key")).count()
    is_hot = col("count") > hot_key_threshold
    return counts.groupBy("part").agg(
        collect_list(when(is_hot, col("key"))).alias("hot_keys"),
        sum_or_zero(when(~is_hot, col("count"))).alias("other_rows"),
    )


def _task(
    part: Column, key: Column, partition_sizes: Mapping[int, int], num_tasks: int
) -> Column:
    """Compute the task ID for each key.

    Output partitions occupy consecutive ranges proportional to their sizes. Each key is hashed
    into its partition's range, and the combined range is split evenly across tasks.
    """

    def lookup_by_partition(values: Sequence[int]) -> Column:
        entries = ", ".join(
            f"{part_id}L, {value}L" for part_id, value in zip(part_ids, values)
        )
        return try_element_at(expr(f"map({entries})"), part)

    part_ids, sizes = zip(*sorted(partition_sizes.items()))
    *offsets, total = accumulate(sizes, initial=0)
    position = lookup_by_partition(offsets) + pmod(key, lookup_by_partition(sizes))
    # A partition missing from the sample is small, so assign all of it to one task.
    return coalesce(
        floor(position * num_tasks / total), pmod(part, lit(num_tasks))
    ).cast("int")
