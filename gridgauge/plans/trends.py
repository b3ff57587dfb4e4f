"""Outage duration trends per set and decomposition of year-over-year changes per state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.plans.current_values import read_current_series, read_set_months
from gridgauge.sources.crosswalk import crosswalk, set_states

# With at least this many degrees of freedom, two standard errors give roughly 95% confidence.
MIN_DEGREES_OF_FREEDOM = 10
STANDARD_ERRORS = 2


def set_duration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual growth factor of 1 + DEC for each set and test its significance.

    The regression fits a shared slope with a separate intercept per calendar month. This avoids
    a spurious trend when a series starts in the dry season and ends in the wet season.
    """
    year, log_value = col("year"), log1p("value")
    set_stats = (
        read_current_series(spark, data_dir, ["DEC"])
        .filter(col("value") >= 0)
        .groupBy("set_id", "month")
        .agg(
            count("*").alias("points"),
            regr_sxx(log_value, year).alias("sxx"),
            regr_sxy(log_value, year).alias("sxy"),
            regr_syy(log_value, year).alias("syy"),
        )
        .groupBy("set_id")
        .agg(
            F.sum("points").alias("month_count"),
            (F.sum("points") - count("*") - 1).alias("freedom"),
            *(F.sum(name).alias(name) for name in ("sxx", "sxy", "syy")),
        )
        .filter(col("freedom") >= MIN_DEGREES_OF_FREEDOM)
    )
    sxx, sxy, syy = map(col, ("sxx", "sxy", "syy"))
    slope = sxy / sxx
    residual_ss = greatest(syy - slope * sxy, lit(0.0))
    margin = STANDARD_ERRORS * sqrt(residual_ss / col("freedom") / sxx)
    trend = (
        when(F.round(slope - margin, 6) > 0, "worsening")
        .when(F.round(slope + margin, 6) < 0, "improving")
        .otherwise("unclear")
    )
    return set_stats.select(
        "set_id",
        "month_count",
        exp(slope).alias("yearly_factor"),
        exp(slope - margin).alias("lower_factor"),
        exp(slope + margin).alias("upper_factor"),
        trend.alias("trend"),
    )


def state_change_breakdown(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Decompose each state's year-over-year change in consumer-weighted outage duration.

    ``service_effect`` measures changes within continuing sets, ``mix_effect`` shifts in their
    consumer weights, and ``turnover_effect`` the impact of sets that report in only one year.
    The effects sum to the total change and are null if a state has no set present in both years.
    """
    consumers = col("consumers")
    measures = {"hours": col("dec_value") * consumers, "weight": consumers}
    periods = {"before": year - 1, "now": year}
    set_totals = (
        read_set_months(spark, data_dir, ["DEC", "NumCon"], list(periods.values()))
        .filter(isnotnull("dec_value") & (consumers > 0))
        .groupBy("set_id")
        .agg(
            *(
                F.sum(when(col("year") == period_year, measure)).alias(
                    f"{name}_{period}"
                )
                for period, period_year in periods.items()
                for name, measure in measures.items()
            )
        )
    )
    is_continuing = isnotnull("weight_before") & isnotnull("weight_now")

    def weighted_mean(
        hours: Column, period: str, condition: Column | bool = True
    ) -> Column:
        weight = col(f"weight_{period}")
        is_included = lit(condition)
        return F.sum(when(is_included, hours)) / F.sum(when(is_included, weight))

    hours_before = col("hours_before")
    hours_now = col("hours_now")
    mean_before = weighted_mean(hours_before, "before")
    mean_now = weighted_mean(hours_now, "now")
    continuing_mean_before = weighted_mean(hours_before, "before", is_continuing)
    continuing_mean_now = weighted_mean(hours_now, "now", is_continuing)
    counterfactual_hours = hours_before / col("weight_before") * col("weight_now")
    counterfactual_mean = weighted_mean(counterfactual_hours, "now", is_continuing)
    return (
        set_totals.join(set_states(crosswalk(spark, data_dir)), "set_id")
        .groupBy("state")
        .agg(
            count_if(is_continuing).alias("continuing_sets"),
            mean_before.alias("previous_dec"),
            mean_now.alias("current_dec"),
            (continuing_mean_now - counterfactual_mean).alias("service_effect"),
            (counterfactual_mean - continuing_mean_before).alias("mix_effect"),
            (
                mean_now - continuing_mean_now - (mean_before - continuing_mean_before)
            ).alias("turnover_effect"),
        )
    )
