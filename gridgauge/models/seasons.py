"""Seasonality of outage frequency: clustering sets by seasonal profile, and seasonal adjustment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    exp,
    floor,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
)

from gridgauge.defaults import REPORT_YEARS, YEAR
from gridgauge.operators.fixed_effects import estimate_entity_effects
from gridgauge.operators.kmeans import refine_clusters
from gridgauge.plans.current_values import read_current_series, read_set_months


def cluster_seasonal_profiles(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Group sets with a full year of data into four clusters by monthly outage distribution."""
    annual_series = (
        read_set_months(spark, data_dir, ["FEC"], year)
        .filter(col("fec_value") >= 0)
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("month", "fec_value"))).fec_value.alias(
                "values"
            )
        )
        # Sum in calendar order so equal series get identical floating-point totals and profiles.
        .withColumn("fec_total", aggregate("values", lit(0.0), lambda acc, x: acc + x))
        .filter((size("values") == 12) & (col("fec_total") > 0))
    )
    profiles = annual_series.select(
        "set_id",
        "fec_total",
        array_position("values", array_max("values")).alias("peak_month"),
        transform("values", lambda value: value / col("fec_total")).alias("profile"),
    )
    peak_quarter = floor((col("peak_month") - 1) / 3)
    return refine_clusters(profiles, "profile", 12, peak_quarter, clusters=4).drop(
        "profile"
    )


def season_adjusted_set_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's geometric mean of 1 + FEC, raw and adjusted for national month effects."""
    observations = (
        read_current_series(spark, data_dir, ["FEC"])
        .filter(col("value") >= 0)
        .select(
            "set_id",
            (col("period") - 12 * REPORT_YEARS[0]).cast("int").alias("month_of_decade"),
            log1p("value").alias("level"),
        )
    )
    num_months = 12 * len(REPORT_YEARS)
    return estimate_entity_effects(
        observations, "set_id", "month_of_decade", "level", num_months
    ).select(
        "set_id",
        col("observations").alias("month_count"),
        exp("mean").alias("raw_level"),
        exp("effect").alias("adjusted_level"),
    )
