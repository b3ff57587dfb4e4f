"""Single-pass report profiling with mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from gridgauge.defaults import YEAR
from gridgauge.operators.subtotals import level_name
from gridgauge.sources.indicators import (
    indicator_rows,
    select_indicators,
    valid_reports,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4000

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Minimum estimated share of an indicator's rows for a value to be reported. This many counters
# keep the count error under 0.1 percent of the rows, so every value above 1 percent is reported
# and none below 0.5 percent.
FREQUENT_ITEM_SUPPORT = 0.0075
FREQUENT_ITEM_COUNTERS = 4000


def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Estimate the median and upper percentiles of each indicator per utility."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        select_indicators(indicator_rows(spark, data_dir, dated=False), year)
        .groupBy("utility", "indicator")
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_sets_hit_by_external_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sets with externally caused outages, by utility, year and overall."""
    sketches = (
        valid_reports(indicator_rows(spark, data_dir), ["FECXN"])
        .filter((col("value") > 0) & isnotnull("utility"))
        .groupBy("utility", "year")
        .agg(
            count("*").alias("reports"),
            # Hash the ID: the sketch ignores empty strings, but an empty ID still counts as a set.
            hll_sketch_agg(xxhash64("set_id"), HLL_PRECISION).alias("sets"),
        )
    )
    totals = sketches.cube("utility", "year").agg(
        F.sum("reports").alias("report_count"),
        hll_sketch_estimate(hll_union_agg("sets")).alias("set_estimate"),
    )
    level = level_name("utility", "year", ("utility_year", "utility", "year", "all"))
    return totals.select(level, "*")


def approx_frequent_values(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find values that account for about one percent or more of an indicator's reports."""
    max_items = lit(int(2 / FREQUENT_ITEM_SUPPORT))
    top_k = call_function(
        "approx_top_k", col("value"), max_items, lit(FREQUENT_ITEM_COUNTERS)
    )
    return (
        select_indicators(indicator_rows(spark, data_dir, dated=False), year)
        .groupBy("indicator")
        .agg(top_k.alias("top"), count("*").alias("row_count"))
        .select(
            "indicator", inline("top").alias("value", "count_estimate"), "row_count"
        )
        .filter(col("count_estimate") >= FREQUENT_ITEM_SUPPORT * col("row_count"))
    )
