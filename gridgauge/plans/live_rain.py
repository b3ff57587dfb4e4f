"""Live station rainfall: peaks, nearest-neighbour imputation and faulty gauge detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.functions.dates import epoch_hour_to_date, epoch_hour_to_timestamp
from gridgauge.functions.geography import has_valid_coordinates
from gridgauge.operators.nearest import find_nearest_neighbours
from gridgauge.sources.feed import feed_readings, feed_stations, observed_at
from gridgauge.storage.workspace import materialize

NUM_NEIGHBOURS = 3

# Clamp donor station distances to this minimum to avoid infinite weights.
MIN_DONOR_DISTANCE_KM = 1.0

# A gauge is suspect if its monthly total and the neighbour estimate differ by more than this
# factor, and the larger of the two exceeds this minimum rainfall.
SUSPECT_FACTOR = 4
MIN_SIGNIFICANT_RAIN_MM = 20.0


def peak_24_hour_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live station's wettest 24-hour window ending in each month, earliest on ties.

    Readings are partitioned by station and month, with a 23-hour overlap from the previous month.
    This bounds each window partition to about a month, regardless of the station's history.
    """
    reading_month, overlap_month = (
        trunc(epoch_hour_to_date(col("hour") + h), "month") for h in (0, 23)
    )
    partition_keys = ["station_code", "month_start"]
    window_24h = Window.partitionBy(partition_keys).orderBy("hour").rangeBetween(-23, 0)
    rolling_totals_df = (
        feed_readings(spark, data_dir, ["rain_mm"])
        .dropna(subset="rain_mm")
        .withColumn(
            "month_start", explode(array_distinct(array(reading_month, overlap_month)))
        )
        .select(
            *partition_keys,
            "hour",
            F.sum("rain_mm").over(window_24h).alias("rain_24h_mm"),
            F.count("*").over(window_24h).alias("hours_counted"),
        )
        .filter(col("month_start") == reading_month)
    )
    sort_key = struct(
        -F.round("rain_24h_mm", 6), "hour", "rain_24h_mm", "hours_counted"
    )
    peaks_df = rolling_totals_df.groupBy(partition_keys).agg(
        F.min(sort_key).alias("peak")
    )
    return peaks_df.select(
        "station_code",
        F.year("month_start").cast("long").alias("year"),
        month("month_start").cast("long").alias("month"),
        epoch_hour_to_timestamp(col("peak.hour")).alias("ended_at"),
        "peak.rain_24h_mm",
        "peak.hours_counted",
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, count: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each live station with valid coordinates."""
    stations_df = feed_stations(spark, data_dir).filter(has_valid_coordinates())
    neighbours_df = find_nearest_neighbours(stations_df, "station_code", count)
    return neighbours_df.withColumnsRenamed(
        {"neighbour": "neighbour_code", "distance": "distance_km"}
    )


def fill_rain_from_neighbours(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Impute missing hourly rainfall from neighbours, weighted by inverse squared distance."""
    readings_df = materialize(
        feed_readings(spark, data_dir, ["rain_mm"])
        .filter(F.year(epoch_hour_to_date(col("hour"))) == year)
        .select("station_code", "hour", "rain_mm")
    )
    gaps_df = _find_missing_rain_hours(readings_df)
    neighbours_df = nearest_stations(spark, data_dir)
    estimates_df = _with_neighbours_estimate(
        gaps_df, readings_df.dropna(), neighbours_df, "hour"
    )
    return estimates_df.select(
        "station_code", observed_at(), "donor_count", "estimated_rain_mm"
    )


def check_rain_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live station's monthly rainfall with the neighbour estimate for the same days.

    A blocked gauge reports valid zeros, which single-station checks cannot tell from drought.
    Days are compared by mean rainfall per reported hour, so missing readings bias neither side.
    """
    daily_df = materialize(
        feed_readings(spark, data_dir, ["rain_mm"])
        .dropna(subset="rain_mm")
        .groupBy("station_code", epoch_hour_to_date(col("hour")).alias("day"))
        .agg(avg("rain_mm").alias("rain_mm"), F.count("*").alias("hours"))
    )
    targets_df = daily_df.withColumnRenamed("rain_mm", "own_rain_mm")
    hours = col("hours")
    monthly_df = (
        _with_neighbours_estimate(
            targets_df, daily_df, nearest_stations(spark, data_dir), "day"
        )
        .filter(col("donor_count") > 0)
        .groupBy("station_code", trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days_compared"),
            F.sum(col("own_rain_mm") * hours).alias("measured_mm"),
            F.sum(col("estimated_rain_mm") * hours).alias("expected_mm"),
        )
    )

    def significantly_exceeds(value_col: str, baseline_col: str) -> Column:
        threshold = greatest(
            col(baseline_col) * SUSPECT_FACTOR, lit(MIN_SIGNIFICANT_RAIN_MM)
        )
        return F.round(col(value_col) - threshold, 6) > 0

    gauge_status = (
        when(significantly_exceeds("expected_mm", "measured_mm"), "too_dry")
        .when(significantly_exceeds("measured_mm", "expected_mm"), "too_wet")
        .otherwise("plausible")
    )
    return monthly_df.withColumn("verdict", gauge_status)


def _with_neighbours_estimate(
    targets_df: DataFrame,
    readings_df: DataFrame,
    neighbours_df: DataFrame,
    time_col: str,
) -> DataFrame:
    """Add the weighted mean of the neighbours' ``rain_mm`` to each target station and time."""
    donors_df = readings_df.select(
        col("station_code").alias("neighbour_code"), time_col, "rain_mm"
    )
    rain = col("rain_mm")
    distance = greatest("distance_km", lit(MIN_DONOR_DISTANCE_KM))
    weight = when(rain.isNotNull(), 1 / (distance * distance))
    return (
        targets_df.join(neighbours_df, "station_code")
        .join(donors_df, ["neighbour_code", time_col], "left")
        .groupBy(targets_df.columns)
        .agg(
            F.count(rain).alias("donor_count"),
            (F.sum(rain * weight) / F.sum(weight)).alias("estimated_rain_mm"),
        )
    )


def _find_missing_rain_hours(readings_df: DataFrame) -> DataFrame:
    """Return each station's hours that are missing between readings or have null ``rain_mm``."""
    hour = col("hour")
    previous_hour = lag(hour).over(Window.partitionBy("station_code").orderBy(hour))
    gaps_df = readings_df.select(
        "station_code",
        coalesce(previous_hour + 1, hour).alias("first"),
        when(isnull("rain_mm"), hour).otherwise(hour - 1).alias("last"),
    )
    return gaps_df.filter(col("first") <= col("last")).select(
        "station_code", explode(sequence("first", "last")).alias("hour")
    )
