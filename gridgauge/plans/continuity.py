"""Outage aggregates and rankings by set and utility."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    col,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    try_divide,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.operators.ordering import top_n_per_group, with_running_totals
from gridgauge.operators.subtotals import level_name
from gridgauge.plans.current_values import read_set_months
from gridgauge.sources.crosswalk import crosswalk
from gridgauge.storage.workspace import materialize

WORST_SETS = 10


def annual_set_continuity(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute total outage hours, outage frequency and mean outage duration per set and year."""
    duration = col("dec_value")
    frequency = col("fec_value")
    had_outages = duration.isNotNull() & (frequency > 0)
    return (
        read_set_months(spark, data_dir, years=year, with_utility=True)
        .groupBy("set_id", "year")
        .agg(
            max_by("utility", when(isnotnull("utility"), col("month"))).alias(
                "utility"
            ),
            F.sum(duration).alias("dec_total"),
            F.sum(frequency).alias("fec_total"),
            F.count(duration).alias("dec_months"),
            avg("consumers").alias("mean_consumers"),
            try_divide(
                F.sum(when(had_outages, duration)), F.sum(when(had_outages, frequency))
            ).alias("hours_per_outage"),
        )
    )


def rolling_twelve_month_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each set's outage hours and frequency over a trailing window of 12 calendar months."""
    window_12m = Window.partitionBy("set_id").orderBy("period").rangeBetween(-11, 0)
    return read_set_months(spark, data_dir).select(
        "set_id",
        "year",
        "month",
        F.sum("dec_value").over(window_12m).alias("dec_12m"),
        F.sum("fec_value").over(window_12m).alias("fec_12m"),
        F.count("dec_value").over(window_12m).alias("dec_months"),
        F.count("fec_value").over(window_12m).alias("fec_months"),
    )


def utility_continuity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumer-weighted DEC and FEC by utility and nationwide, per quarter and year."""
    consumers = col("consumers")
    quarter = ceil(col("month") / 3).cast("int").alias("quarter")
    # Pre-aggregate by set and quarter, so the four grouping sets expand only a third of the rows.
    set_quarters_df = (
        read_set_months(spark, data_dir, with_utility=True)
        .dropna(subset=["utility", "dec_value", "fec_value"])
        .filter(consumers > 0)
        .groupBy("set_id", "utility", "year", quarter)
        .agg(
            F.sum(col("dec_value") * consumers).alias("hours"),
            F.sum(col("fec_value") * consumers).alias("outages"),
            F.sum(consumers).alias("consumers"),
        )
    )
    keys = ["utility", "year", "quarter"]
    grouping_sets = [keys, ["utility", "year"], ["year", "quarter"], ["year"]]
    rollup_df = set_quarters_df.groupingSets(grouping_sets, *keys).agg(
        count_distinct("set_id").alias("set_count"),
        (F.sum("hours") / F.sum(consumers)).alias("weighted_dec"),
        (F.sum("outages") / F.sum(consumers)).alias("weighted_fec"),
    )
    level_labels = (
        "utility_quarter",
        "utility_year",
        "national_quarter",
        "national_year",
    )
    return rollup_df.select(level_name("utility", "quarter", level_labels), "*")


def worst_sets_per_state(
    spark: SparkSession, data_dir: str, year: int = YEAR, count: int = WORST_SETS
) -> DataFrame:
    """Return the top ``count`` sets in each state by total outage hours for the year."""
    set_states_df = (
        crosswalk(spark, data_dir)
        .dropna(subset="state")
        .groupBy("set_id", "state")
        .agg(count_distinct("municipality_code").alias("municipality_count"))
    )
    annual_df = annual_set_continuity(spark, data_dir, year).dropna(subset="dec_total")
    candidates_df = annual_df.join(set_states_df, "set_id")
    return top_n_per_group(
        candidates_df, ["state"], _worst_first_order("dec_total", 6), count
    ).select(
        "state",
        "place",
        "set_id",
        "utility",
        "dec_total",
        "dec_months",
        "municipality_count",
    )


def standing_within_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every set-month by outage duration across its utility's full history.

    The data can be skewed towards one utility, so distinct values are ranked using range
    partitioning and the ranks are joined back.
    """
    columns = ["set_id", "year", "month", "utility", "dec_value"]
    monthly_df = materialize(
        read_set_months(spark, data_dir, with_utility=True).select(columns).dropna()
    )
    value_counts_df = monthly_df.groupBy("utility", "dec_value").agg(
        F.count("*").alias("peers")
    )
    ranked_df = with_running_totals(
        value_counts_df, ["utility"], ["dec_value"], ["peers"]
    )
    cumulative_count = col("running_peers")
    total_count = col("total_peers")
    return monthly_df.join(ranked_df, ["utility", "dec_value"]).select(
        *columns,
        (total_count - cumulative_count + 1).alias("worst_rank"),
        (cumulative_count / total_count).alias("share_not_above"),
    )


def outage_burden_concentration(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Rank sets by consumer-hours without power, with the cumulative national share."""
    duration = col("dec_value")
    consumers = col("consumers")
    consumer_hours_df = (
        read_set_months(spark, data_dir, ["DEC", "NumCon"], year)
        .filter((duration > 0) & (consumers > 0))
        .groupBy("year", "set_id")
        .agg(F.sum(duration * consumers).alias("hours"), lit(1).alias("sets"))
    )
    ranked_df = with_running_totals(
        consumer_hours_df, ["year"], _worst_first_order("hours", 2), ["sets", "hours"]
    )
    return ranked_df.select(
        "set_id",
        col("running_sets").alias("place"),
        col("hours").alias("consumer_hours"),
        (col("running_hours") / col("total_hours")).alias("cumulative_share"),
    )


def _worst_first_order(total_col: str, decimals: int) -> list[Column]:
    """Order by descending total, then set ID, rounding so floating-point error can't break ties."""
    return [F.round(total_col, decimals).desc(), asc("set_id")]
