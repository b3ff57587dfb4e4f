"""A year-ahead forecast of each set's monthly outage hours.

Each set's log duration is modelled as a level plus one annual harmonic. Outliers are clipped around
the set's median first, and the seasonal term is shrunk, since a few years of history are noisy.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    signum,
    sin,
    struct,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.functions.dates import explode_months
from gridgauge.plans.current_values import read_current_series
from gridgauge.storage.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_HISTORY_MONTHS = 12

# Hours added before the log transform, to avoid log(0) for months without outages.
LOG_OFFSET = 0.1
MAX_LOG_DEVIATION = 1.0
# Shrinkage prior: fit the seasonal term as if there were this many extra non-seasonal months.
FLAT_PRIOR_MONTHS = 6


def forecast_set_duration(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Forecast ``year`` from earlier years, alongside the actual and previous-year values."""
    actual = col("actual_dec")
    last_year = col("last_year_dec")
    forecasts, errors = materialize_with_metrics(
        forecast_year(read_current_series(spark, data_dir, ["DEC"]), year),
        model=avg(when(last_year.isNotNull(), F.abs(col("forecast_dec") - actual))),
        last_year=avg(F.abs(last_year - actual)),
    )
    log.info(
        "Mean absolute error: %(model)s, against %(last_year)s by repeating last year",
        errors,
    )
    return forecasts


def forecast_year(durations: DataFrame, year: int) -> DataFrame:
    """Return twelve monthly forecasts for each set whose current DEC values have enough history."""
    month, value = col("month"), col("value")
    set_window = Window.partitionBy("set_id")
    # Null from the forecast year onward, to prevent future data from leaking into the aggregates.
    log_history = when(
        col("year") < year, F.log(greatest(value, lit(0.0)) + LOG_OFFSET)
    )
    deviation = log_history - col("median")
    clipped_deviation = signum(deviation) * least(
        F.abs(deviation), lit(MAX_LOG_DEVIATION)
    )

    def collect_monthly_values(target_year: int) -> Column:
        entries = collect_list(when(col("year") == target_year, struct(month, value)))
        return map_from_entries(entries)

    angle = month * (2 * math.pi / 12)
    models = (
        durations.filter(col("year") <= year)
        .withColumn("median", median(log_history).over(set_window))
        .groupBy("set_id")
        .agg(
            count(log_history).alias("history"),
            avg(col("median") + clipped_deviation).alias("level"),
            covar_pop(clipped_deviation, cos(angle)).alias("cosine"),
            covar_pop(clipped_deviation, sin(angle)).alias("sine"),
            collect_monthly_values(year).alias("actual"),
            collect_monthly_values(year - 1).alias("last_year"),
        )
        .filter(col("history") >= MIN_HISTORY_MONTHS)
    )
    shrinkage = col("history") / (col("history") + FLAT_PRIOR_MONTHS)
    seasonal = 2 * shrinkage * (col("cosine") * cos(angle) + col("sine") * sin(angle))
    return models.withColumn("month", explode_months()).select(
        "set_id",
        month,
        greatest(exp(col("level") + seasonal) - LOG_OFFSET, lit(0.0)).alias(
            "forecast_dec"
        ),
        col("actual")[month].alias("actual_dec"),
        col("last_year")[month].alias("last_year_dec"),
    )
