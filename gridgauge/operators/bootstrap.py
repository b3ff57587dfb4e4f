"""A cluster bootstrap that splits large groups across tasks.

A group's units are hash-partitioned into blocks. Each block uses a shared seed to compute its
share of a resample's draws, then samples locally. The draws across all blocks add up to exactly
the group's size, which matters for small groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    crc32,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gridgauge.operators.joins import splittable_join
from gridgauge.operators.tasks import register_pickle_by_value
from gridgauge.storage.workspace import materialize

register_pickle_by_value(__name__)

RESAMPLES = 1000
UNITS_PER_BLOCK = 10_000


def bootstrap_mean_interval(
    units: DataFrame,
    group_col: str,
    id_col: str,
    sum_col: str,
    count_col: str,
    confidence: float = 0.95,
    units_per_block: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Return each group's number of ``units``, pooled ``mean`` and bootstrap confidence interval.

    Each unit holds the sum and the positive count of its values, and is resampled as a whole.
    ``group_col`` must be a string column. Sampling is deterministic regardless of partitioning.
    """
    units = materialize(
        units.select(group_col, id_col, sum_col, count_col).toDF(
            "group", "id", "sum", "n"
        )
    )
    group_stats = units.groupBy("group").agg(
        count("*").alias("units"), (F.sum("sum") / F.sum("n")).alias("mean")
    )
    block_id = pmod(xxhash64("id"), ceil(col("units") / units_per_block)).alias("block")
    by_block = splittable_join(units, group_stats, ["group"]).groupBy("group", block_id)
    blocks = by_block.agg(
        sort_array(collect_list(struct("id", "sum", "n"))).alias("members")
    )
    layouts = (
        by_block.agg(count("*").alias("size"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("block", "size"))).alias("layout"))
    )
    # Blocks are small but compute-heavy, so their partitions must not be coalesced by size.
    partitioned_blocks = splittable_join(blocks, layouts, ["group"]).repartition(
        units.sparkSession.sparkContext.defaultParallelism, "group", "block"
    )
    partial_sums = partitioned_blocks.select(
        "group",
        crc32("group").alias("seed"),
        (array_position("layout.block", col("block")) - 1).alias("position"),
        col("layout.size").alias("sizes"),
        col("members.sum").alias("sums"),
        col("members.n").alias("counts"),
    ).mapInArrow(_resample_blocks, "group string, resample long, sum double, n double")

    tail_probability = (1 - confidence) / 2
    means = partial_sums.groupBy("group", "resample").agg(
        (F.sum("sum") / F.sum("n")).alias("drawn")
    )
    sorted_means = sort_array(collect_list("drawn"))
    bounds = means.groupBy("group").agg(
        sorted_means[int(tail_probability * RESAMPLES)].alias("lower_bound"),
        sorted_means[RESAMPLES - 1 - int(tail_probability * RESAMPLES)].alias(
            "upper_bound"
        ),
    )
    return group_stats.join(bounds, "group").withColumnRenamed("group", group_col)


def _resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield _resample_block(**batch.slice(row_index, 1).to_pylist()[0])


def _resample_block(
    group: str,
    seed: int,
    position: int,
    sizes: list[int],
    sums: list[float],
    counts: list[float],
) -> pa.RecordBatch:
    """Return each resample's partial sum and count for the block at ``position`` in ``sizes``."""
    group_rng, block_rng = (
        np.random.default_rng([seed, stream]) for stream in (0, 1 + position)
    )
    draw_counts = group_rng.multinomial(
        sum(sizes), np.divide(sizes, sum(sizes)), RESAMPLES
    )[:, position]
    units = np.array([sums, counts], dtype=float)
    totals = np.array(
        [
            units.take(block_rng.integers(len(sums), size=n), axis=1).sum(axis=1)
            for n in draw_counts
        ]
    )
    columns = [[group] * RESAMPLES, np.arange(RESAMPLES), totals[:, 0], totals[:, 1]]
    return pa.record_batch(columns, names=["group", "resample", "sum", "n"])
