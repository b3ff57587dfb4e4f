"""Anomaly detection on each set's monthly outage indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
)

from gridgauge.functions.dates import period_start
from gridgauge.operators.ordering import with_running_totals
from gridgauge.operators.runs import group_by_sessions
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.plans.current_values import read_current_series
from gridgauge.storage.workspace import materialize

# Scales the median absolute deviation (MAD) to the standard deviation for normal data.
NORMAL_CONSISTENCY = 1.4826
OUTLIER_SCORE = 3.5
MIN_SERIES_MONTHS = 12
MIN_DEVIATION = 1e-6

# A month is bad above this percentile of all sets; a streak is chronic from this many in a row.
BAD_MONTH_PERCENTILE = 90
MIN_STREAK_MONTHS = 3


def outlier_set_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's monthly outliers, using the MAD-based modified z-score."""
    series_df = (
        read_current_series(spark, data_dir, ["DEC", "FEC"])
        .groupBy("set_id", "indicator")
        .agg(collect_list(struct("year", "month", "value")).alias("months"))
        .filter(F.size("months") >= MIN_SERIES_MONTHS)
    )
    values = col("months.value")
    median = col("median_value")
    mad = col("deviation")
    series_df = _with_median(series_df, "median_value", values)
    series_df = _with_median(
        series_df, "deviation", transform(values, lambda v: F.abs(v - median))
    )
    z_score = try_divide(col("value") - median, NORMAL_CONSISTENCY * mad)
    return (
        series_df.filter(mad >= MIN_DEVIATION)
        .select("set_id", "indicator", inline("months"), median, mad)
        .withColumn("score", z_score)
        .filter(F.abs("score") > OUTLIER_SCORE)
    )


def chronic_outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of months in which a set was in the worst national decile of outage duration."""
    durations_df = materialize(
        read_current_series(spark, data_dir, ["DEC"]).select(
            "set_id", "period", "value"
        )
    )
    # Use running counts, since Spark's exact percentile collects a month's values in one task.
    counts_df = durations_df.groupBy("period", "value").agg(count("*").alias("sets"))
    thresholds_df = (
        with_running_totals(counts_df, ["period"], ["value"], ["sets"])
        .filter(col("running_sets") * 100 >= col("total_sets") * BAD_MONTH_PERCENTILE)
        .groupBy("period")
        .agg(F.min("value").alias("limit"))
    )
    # Safe to broadcast: there is at most one threshold per month of the decade.
    joined_df = durations_df.join(broadcast(thresholds_df), "period")
    bad_months_df = joined_df.filter(col("value") > col("limit"))
    streaks_df = group_by_sessions(
        bad_months_df, ["set_id"], "period", longest_step=1
    ).agg(
        period_start(F.min("period")).alias("first_month"),
        period_start(F.max("period")).alias("last_month"),
        count("*").alias("month_count"),
        F.sum("value").alias("dec_total"),
    )
    return streaks_df.filter(col("month_count") >= MIN_STREAK_MONTHS).drop("run")


def _with_median(df: DataFrame, output_col: str, values: Column) -> DataFrame:
    """Add an array's median: the mean of its two middle values, which coincide for an odd size."""
    size = F.size("ordered")
    low = get("ordered", shiftright(size - 1, 1))
    high = get("ordered", shiftright(size, 1))
    sorted_array_df = df.withColumn("ordered", sort_array(values))
    return with_columns_no_pushdown(
        sorted_array_df, **{output_col: (low + high) / 2}
    ).drop("ordered")
