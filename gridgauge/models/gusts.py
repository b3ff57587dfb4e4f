"""Impute gusts from wind, rain and humidity for the hours in which the gust sensor failed."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnull, lit, sqrt, zeroifnull

from gridgauge.functions.dates import day_start_epoch_hour
from gridgauge.operators import least_squares
from gridgauge.sources.feed import feed_readings, observed_at
from gridgauge.storage.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

HOLDOUT_START = date(2025, 1, 25)


def impute_missing_gusts(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Estimate the gust for every reading outside the training set that has a wind speed."""
    return estimate_gusts(feed_readings(spark, data_dir), held_out_from)


def estimate_gusts(readings: DataFrame, held_out_from: date) -> DataFrame:
    """Fit a linear model to gusts measured before ``held_out_from`` and predict the rest."""
    columns = ("station_code", "hour", "gust_ms", "wind_ms", "rain_mm", "humidity_pct")
    features = _build_features()
    df = materialize(readings.dropna(subset="wind_ms").select(*columns)).withColumns(
        features
    )

    gust = col("gust_ms")
    is_training = (col("hour") < day_start_epoch_hour(held_out_from)) & gust.isNotNull()
    model = least_squares.fit(df.filter(is_training), "gust_ms", list(features))
    estimate = (
        greatest(model.predict(), lit(0.0)) if model else lit(None).cast("double")
    )

    estimates, errors = materialize_with_metrics(
        df.filter(~is_training).select(
            "station_code", observed_at(), gust, estimate.alias("estimated_gust_ms")
        ),
        model=avg(F.abs(gust - col("estimated_gust_ms"))),
        mean=avg(F.abs(gust - (model.target_mean if model else None))),
    )
    log.info(
        "Mean absolute error: %(model)s m/s, against %(mean)s for the training mean",
        errors,
    )
    return estimates


def _build_features() -> dict[str, Column]:
    """Build features, zero-filling null rain and humidity and flagging missing humidity."""
    return {
        "wind": col("wind_ms"),
        "rain_root": sqrt(zeroifnull("rain_mm")),
        "humidity": zeroifnull("humidity_pct"),
        "no_humidity": isnull("humidity_pct").cast("double"),
    }
