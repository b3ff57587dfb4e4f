"""Monthly station completeness metrics and state weather filtered by coverage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
)

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.functions.dates import epoch_hour_to_date, explode_months, hours_in_month
from gridgauge.functions.statistics import count_at_least, sum_or_zero
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.sources.feed import (
    feed_readings,
    feed_stations,
    with_state,
    nullify_sentinels,
)
from gridgauge.sources.stations import hourly_readings, inspect_files, station_files

# Minimum percentage of hours with a rain value for a station-month to be included.
MIN_COVERAGE_PERCENT = 80

_MEASURES = ("rain_mm", "gust_ms")


def screened_state_weather(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Compute monthly state weather from archive and live readings.

    Sentinel values, duplicate readings and low-coverage station-months are excluded.
    """
    columns = ("state", "station_code", "hour", *_MEASURES)
    archive = nullify_sentinels(read_archive_readings(spark, data_dir, year), _MEASURES)
    live = with_state(
        feed_readings(spark, data_dir, _MEASURES), feed_stations(spark, data_dir)
    )
    live = live.filter(F.year(epoch_hour_to_date(col("hour"))) == year)
    readings = (
        archive.select(*columns)
        .unionByName(live.select(*columns))
        .dropna(subset="state")
    )
    station_months = (
        max_rain_per_hour(
            readings, ["state", "station_code"], F.max("gust_ms").alias("gust_ms")
        )
        .groupBy("state", "station_code", F.month("day").cast("long").alias("month"))
        .agg(
            count("rain_mm").alias("rain_hours"),
            F.sum("rain_mm").alias("rain_mm"),
            F.max("gust_ms").alias("gust_ms"),
            count_at_least(col("rain_mm"), heavy_rain_mm).alias("heavy_hours"),
        )
    )
    meets_coverage = (
        col("rain_hours") * 100
        >= hours_in_month(year, col("month")) * MIN_COVERAGE_PERCENT
    )
    return station_months.groupBy("state", "month").agg(
        count("*").alias("stations_seen"),
        count_if(meets_coverage).alias("stations_used"),
        avg(when(meets_coverage, col("rain_mm"))).alias("mean_rain_mm"),
        F.max(when(meets_coverage, col("gust_ms"))).alias("max_gust_ms"),
        sum_or_zero(when(meets_coverage, col("heavy_hours"))).alias("heavy_rain_hours"),
    )


def station_completeness(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Report hourly coverage, duplicate rows and the longest gap per archive station and month."""
    # Encode each day's hours as a 24-bit mask (midnight is the high bit) to shuffle only daily rows.
    hour_bit = expr("shiftleft(1, int(23 - pmod(hour, 24)))")
    stations = (
        read_archive_readings(spark, data_dir, year)
        .groupBy(
            "station_code", "month", F.day(epoch_hour_to_date(col("hour"))).alias("day")
        )
        .agg(
            count("*").alias("rows"),
            bit_or(hour_bit).alias("present"),
            bit_or(when(col("rain_mm") >= 0, hour_bit).otherwise(0)).alias("with_rain"),
        )
        .groupBy("station_code")
        .agg(
            collect_list(struct("month", "day", "rows", "present", "with_rain")).alias(
                "days"
            )
        )
    )
    month = col("month")
    station_months = stations.withColumn("month", explode_months()).withColumn(
        "days", F.filter("days", lambda day: day.month == month)
    )

    def sum_over_days(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            "days", lit(0).cast("long"), lambda acc, day: acc + value_fn(day)
        )

    expected_hours = hours_in_month(year, month)
    bits_by_day = map_from_arrays("days.day", "days.present")
    daily_bitstrings = transform(
        sequence(lit(1), (expected_hours / 24).cast("int")),
        lambda day: lpad(F.bin(coalesce(col("bits_by_day")[day], lit(0))), 24, "0"),
    )
    longest_gap = array_max(split(array_join(daily_bitstrings, ""), "1+"))
    return with_columns_no_pushdown(station_months, bits_by_day=bits_by_day).select(
        "station_code",
        month,
        expected_hours.alias("hours_expected"),
        sum_over_days(lambda day: bit_count(day.present)).alias("hours_present"),
        sum_over_days(lambda day: bit_count(day.with_rain)).alias(
            "hours_with_rain_value"
        ),
        sum_over_days(lambda day: day.rows - bit_count(day.present)).alias(
            "repeated_rows"
        ),
        length(longest_gap).cast("long").alias("longest_gap_hours"),
    )


def max_rain_per_hour(
    readings: DataFrame, keys: Sequence[str], *daily_aggs: Column
) -> DataFrame:
    """Return 24 rows per key and ``day`` with the hourly maximum ``rain_mm`` and daily aggregates.

    Aggregating into one slot per hour means that only one row per day is shuffled.
    """
    hourly_maxima = (
        F.max(when(col("slot") == hour, col("rain_mm"))) for hour in range(24)
    )
    return (
        readings.withColumn("slot", pmod("hour", 24))
        .groupBy(*keys, epoch_hour_to_date(col("hour")).alias("day"))
        .agg(array(*hourly_maxima).alias("rain_mm"), *daily_aggs)
        .withColumn("rain_mm", explode_outer("rain_mm"))
    )


def read_archive_readings(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Load the archive readings that have a station code and a valid hour within the year."""
    readings = hourly_readings(inspect_files(station_files(spark, data_dir, year)))
    return readings.filter(col("year") == year).dropna(subset=["station_code", "hour"])
