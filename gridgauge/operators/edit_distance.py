"""An exact edit-distance join that avoids a cross join.

If a string is split into ``max_edits + 1`` segments, at least one appears unchanged in any match,
near its original position. An equi-join on segments therefore finds every match. The bounds on
how far a segment can shift are from Li et al., "Pass-Join" (2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    substr,
)


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return distinct row pairs whose strings are within ``max_edits``, with their ``distance``."""
    segment_index = col("_piece")
    length = col("_length")
    shift = col("_shift")
    start = floor(segment_index * length / (max_edits + 1)).cast("int")
    end = floor((segment_index + 1) * length / (max_edits + 1)).cast("int")

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    segments = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_piece", explode_range(0, max_edits))
        .withColumn("_letters", substr(right_col, start + 1, end - start))
    )
    left_length = F.length(left_col)
    edits_before = F.abs(shift)
    edits_after = F.abs(left_length - length - shift)
    is_valid_shift = (edits_before <= segment_index) & (
        edits_after <= max_edits - segment_index
    )
    probes = (
        left.withColumn(
            "_length", explode_range(left_length - max_edits, left_length + max_edits)
        )
        .withColumn("_piece", explode_range(0, max_edits))
        .withColumn("_shift", explode_range(-max_edits, max_edits))
        .filter(is_valid_shift & (start + shift >= 0) & (end + shift <= left_length))
        .withColumn("_letters", substr(left_col, start + shift + 1, end - start))
    )
    distance = levenshtein(left_col, right_col, max_edits).alias("distance")
    return (
        probes.join(segments, ["_length", "_piece", "_letters"])
        .select(*left.columns, *right.columns, distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
