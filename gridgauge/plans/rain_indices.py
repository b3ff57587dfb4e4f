"""Annual precipitation indices per station: rainfall totals, extremes, and wet and dry spells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, unix_date, when, zeroifnull

from gridgauge.defaults import YEAR
from gridgauge.functions.statistics import count_at_least, sum_or_zero
from gridgauge.operators.runs import group_by_runs
from gridgauge.plans.weather_quality import read_archive_readings, max_rain_per_hour

# Minimum number of hourly rain readings for a day to be included.
MIN_HOURS_PER_DAY = 20

# Standard climate index thresholds, in mm per day.
WET_DAY_MM = 1.0
VERY_WET_DAY_MM = 20.0


def station_rain_indices(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute wet days, max 1- and 5-day rain, and longest wet and dry spells per archived station.

    Hourly readings are deduplicated and sentinel values are dropped. A day with too few readings
    ends a spell and contributes nothing to the rolling five-day total.
    """
    readings = read_archive_readings(spark, data_dir, year).filter(col("rain_mm") >= 0)
    rain = col("rain_mm")
    is_wet = col("is_wet")
    spell_length = col("days")
    five_day_window = (
        Window.partitionBy("station_code").orderBy("day").rangeBetween(-4, 0)
    )
    daily_rain = (
        max_rain_per_hour(readings, ["station_code"])
        .groupBy("station_code", "day")
        # Round off floating-point error so five 0.2 mm readings reach the threshold in any order.
        .agg(F.round(F.sum(rain), 6).alias("rain_mm"), count(rain).alias("hours"))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .withColumns({"day": unix_date("day"), "is_wet": rain >= WET_DAY_MM})
        .withColumn("five_day_mm", F.sum(rain).over(five_day_window))
    )
    spells = group_by_runs(daily_rain, ["station_code"], "day", _continues_spell).agg(
        bool_or(is_wet).alias("is_wet"),
        count("*").alias("days"),
        F.sum(rain).alias("rain_mm"),
        count_at_least(rain, VERY_WET_DAY_MM).alias("very_wet_days"),
        F.max(rain).alias("day_mm"),
        F.max("five_day_mm").alias("five_day_mm"),
    )
    return spells.groupBy("station_code").agg(
        F.sum(spell_length).alias("days_counted"),
        F.sum(rain).alias("total_rain_mm"),
        sum_or_zero(when(is_wet, spell_length)).alias("wet_days"),
        F.sum("very_wet_days").alias("very_wet_days"),
        F.max("day_mm").alias("max_day_mm"),
        F.max("five_day_mm").alias("max_five_day_mm"),
        zeroifnull(F.max(when(is_wet, spell_length))).alias("longest_wet_spell"),
        zeroifnull(F.max(when(~is_wet, spell_length))).alias("longest_dry_spell"),
    )


def _continues_spell(series: WindowSpec) -> Column:
    is_consecutive_day = lag("day").over(series) == col("day") - 1
    return is_consecutive_day & (lag("is_wet").over(series) == col("is_wet"))
