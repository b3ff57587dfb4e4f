"""Split a large group of sets by their rare shingles without losing any similar pair.

Documents that share a long passage collide in the same buckets although few are near duplicates.
This is the prefix and positional filter of Xiao et al. (2008), applied to whole buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, when, xxhash64

from gridgauge.llm.tables import Materializer
from gridgauge.operators.joins import splittable_join


def build_prefix_buckets(
    sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``bucket`` and ``node`` rows such that sets meeting the threshold share a bucket.

    ``sets`` has a ``node`` and its distinct ``shingles``. With shingles sorted rarest first, the
    overlap of two sets is bounded by either one's suffix from their first common shingle. This gives
    each shingle a ``reach``, the size of the largest set that could still be similar. A shingle's
    bucket includes only the sets that have a potential match within that size bound.
    """
    sized = sets.withColumns(
        {"set": xxhash64("shingles"), "size": F.size("shingles").cast("long")}
    )
    postings = sized.select("node", "set", "size", explode("shingles").alias("bucket"))
    shared = splittable_join(
        postings, postings.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    frequency_window = Window.partitionBy("node", "set").orderBy(
        desc("count"), "bucket"
    )
    suffix_length = row_number().over(frequency_window).cast("long")
    prefixes = materialize(
        shared.withColumn("remaining", suffix_length)
        .filter(100 * col("remaining") >= percent * col("size"))
        .withColumn("reach", expr(f"remaining * {100 + percent} div {percent} - size"))
        .select("bucket", "node", "size", "reach")
    )
    size, max_size = col("size"), col("reach")
    # In a similar pair, the smaller set's size bound covers the larger set, and so its own size too.
    bucket_bounds = prefixes.groupBy("bucket").agg(
        F.min(when(size <= max_size, size)).alias("smallest"),
        F.max(max_size).alias("farthest"),
    )
    with_bounds = splittable_join(prefixes, bucket_bounds, ["bucket"])
    return with_bounds.filter("reach >= smallest AND size <= farthest").select(
        "bucket", "node"
    )
