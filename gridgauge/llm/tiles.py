"""Tiling to split pairwise comparisons in arbitrarily large groups into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gridgauge.operators.joins import splittable_join

TILE_KEYS = ("group", "probe_slice", "member_slice")


def replicate_to_tiles(members_df: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate rows so that each probe-member pair in a group appears in exactly one tile.

    Rows have a ``group``, a ``node``, a ``weight`` and a ``probes`` flag. A group's probes and all
    its members are each hash-partitioned into slices of about ``tile_weight``; a tile pairs one
    slice of each. The result adds the ``TILE_KEYS`` columns and ``is_probe``, the replica's side.
    Groups with one row or no probes have nothing to compare and are dropped.
    """

    def count_slices(weight: Column) -> Column:
        return ceil(F.sum(weight) / tile_weight)

    def assign_tiles(
        is_probe: bool, own_count_col: str, other_count_col: str
    ) -> Column:
        own_slice = pmod(xxhash64("node"), col(own_count_col))
        return transform(
            sequence(lit(0), col(other_count_col) - 1),
            lambda other_slice: struct(
                (own_slice if is_probe else other_slice).alias("probe_slice"),
                (other_slice if is_probe else own_slice).alias("member_slice"),
                lit(is_probe).alias("is_probe"),
            ),
        )

    group_sizes_df = members_df.groupBy("group").agg(
        count_slices(when(col("probes"), col("weight"))).alias("probe_slices"),
        count_slices(col("weight")).alias("member_slices"),
        count("*").alias("rows"),
    )
    # Members are often exploded from a small table, and Spark's size estimate ignores the explode.
    # Without the sort-merge hint, it would collect them all on the driver to broadcast them.
    eligible_groups_df = group_sizes_df.filter("rows > 1 AND probe_slices > 0").hint(
        "merge"
    )
    joined_df = splittable_join(members_df, eligible_groups_df, ["group"])
    member_tiles = assign_tiles(False, "member_slices", "probe_slices")
    member_and_probe_tiles = concat(
        member_tiles, assign_tiles(True, "probe_slices", "member_slices")
    )
    tile_assignments = when(col("probes"), member_and_probe_tiles).otherwise(
        member_tiles
    )
    return joined_df.select(*members_df.columns, inline(tile_assignments))
