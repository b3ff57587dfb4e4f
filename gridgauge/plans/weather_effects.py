"""Correlation and regression analyses of outages against rainfall and wind."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    log,
    log1p,
    struct,
)

from gridgauge.defaults import OUTAGE_INDICATORS, YEAR
from gridgauge.functions.statistics import correlation, ratio_if_positive, slope
from gridgauge.operators.least_squares import fit_by_group
from gridgauge.plans.current_values import MEASURE_COLUMNS, read_set_months
from gridgauge.plans.outage_parts import OutageParts
from gridgauge.sources.population import load_population
from gridgauge.storage.workspace import materialize

COMPARED_MEASURES = ("mean_rain_mm", "max_gust_ms", "heavy_rain_hours")
LAGS_IN_MONTHS = (0, 1)
REGRESSION_TERMS = ("mean_rain_mm", "max_gust_ms", "log_population")


def rain_vs_frequency(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return mean rainfall and FEC per state, with their correlation and slope across states."""
    parts = OutageParts(spark, data_dir, year)
    state_means = materialize(
        _state_month_means(parts, ["FEC"])
        .join(parts.weather(), ["state", "month"])
        .groupBy("state")
        .agg(
            count("*").alias("month_count"),
            avg("mean_rain_mm").alias("mean_rain_mm"),
            avg("figure").alias("mean_fec"),
        )
    )
    rain = col("mean_rain_mm")
    frequency = col("mean_fec")
    state_count, corr, fitted_slope = state_means.agg(
        count("*"), correlation(rain, frequency), slope(rain, frequency)
    ).first()
    return state_means.withColumns(
        {
            "state_count": lit(state_count).cast("long"),
            "correlation": lit(corr).cast("double"),
            "slope": lit(fitted_slope).cast("double"),
        }
    )


def rain_effect_within_states(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute each outage indicator's correlation and slope against monthly rainfall, per state.

    Within-state comparison controls for differences between states, such as their grids.
    """
    parts = OutageParts(spark, data_dir, year)
    rain = col("mean_rain_mm")
    indicator_mean = col("figure")
    return (
        _state_month_means(parts, OUTAGE_INDICATORS)
        .join(parts.weather(), ["state", "month"])
        .groupBy("state", "indicator")
        .agg(
            count("*").alias("month_count"),
            correlation(rain, indicator_mean).alias("correlation"),
            (100 * slope(rain, indicator_mean)).alias("change_per_100_mm"),
        )
    )


def weather_indicator_correlations(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Correlate each indicator with each weather measure at lags of zero and one month."""
    parts = OutageParts(spark, data_dir, year)
    lagged_weather = (
        parts.weather()
        .unpivot(["state", "month"], list(COMPARED_MEASURES), "measure", "amount")
        .withColumn("lag_months", explode(lit(list(LAGS_IN_MONTHS))))
        .withColumn("month", col("month") + col("lag_months"))
    )
    pairs = _state_month_means(parts, OUTAGE_INDICATORS).join(
        lagged_weather, ["state", "month"]
    )

    # Add null placeholder rows so that combinations with no data still appear in the output.
    keys = ("indicator", "measure", "lag_months")
    combinations = itertools.product(
        OUTAGE_INDICATORS, COMPARED_MEASURES, LAGS_IN_MONTHS
    )
    key_structs = array(
        *(struct(*map(lit, combination)) for combination in combinations)
    )
    placeholders = spark.range(0, 1, 1, 1).select(inline(key_structs).alias(*keys))
    return (
        pairs.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("amount").alias("pair_count"),
            correlation(col("amount"), col("figure")).alias("correlation"),
        )
    )


def external_cause_share(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the share of externally caused outages per state-month, joined with weather."""
    parts = OutageParts(spark, data_dir, year)
    complete_set_months = read_set_months(
        spark, data_dir, OUTAGE_INDICATORS, year
    ).dropna(subset=[MEASURE_COLUMNS[indicator] for indicator in OUTAGE_INDICATORS])
    shares = (
        complete_set_months.join(parts.set_states(), "set_id")
        .groupBy("state", "month")
        .agg(
            count("*").alias("set_count"),
            ratio_if_positive(F.sum("decxn_value"), F.sum("dec_value")).alias(
                "duration_share"
            ),
            ratio_if_positive(F.sum("fecxn_value"), F.sum("fec_value")).alias(
                "frequency_share"
            ),
        )
    )
    weather = parts.weather().select("state", "month", "mean_rain_mm", "max_gust_ms")
    return shares.join(weather, ["state", "month"], "left")


def outage_driver_regression(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Fit multiple regressions of log duration and log frequency on rain, gusts and log population."""
    parts = OutageParts(spark, data_dir, year)
    targets = (
        parts.values(["DEC", "FEC"])
        .filter(col("value") >= 0)
        .groupBy("indicator", "set_id", "month")
        .agg(log1p(avg("value")).alias("target"))
    )
    populations = load_population(spark, data_dir).filter(col("population") > 0)
    log_populations = (
        parts.crosswalk()
        .join(
            populations.select("municipality_code", "population").distinct(),
            "municipality_code",
        )
        .select("set_id", "state", "population")
        .distinct()
        .groupBy("set_id", "state")
        .agg(avg(log("population")).alias("log_population"))
    )
    weather = parts.weather().dropna(subset="max_gust_ms")
    observations = targets.join(log_populations, "set_id").join(
        weather, ["state", "month"]
    )
    return fit_by_group(observations, "indicator", "target", REGRESSION_TERMS)


def _state_month_means(parts: OutageParts, indicators: Sequence[str]) -> DataFrame:
    """Average the deduplicated set-level values by indicator, state and month."""
    return (
        parts.values(indicators)
        .join(parts.set_states(), "set_id")
        .groupBy("indicator", "state", "month")
        .agg(avg("value").alias("figure"))
    )
