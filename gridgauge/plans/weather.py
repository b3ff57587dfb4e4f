"""Monthly station and state aggregates of hourly weather archive readings."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnotnull,
    size,
    when,
    xxhash64,
)

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.functions.statistics import sum_or_zero
from gridgauge.operators.joins import Lookup
from gridgauge.sources.stations import (
    STATION_COLUMNS,
    distribute_station_files,
    hourly_readings,
    inspect_files,
    require_readable,
    station_files,
    read_year_files,
)

log = logging.getLogger(__name__)

STATE_MONTH_KEYS = ("state", "year", "month")
WEATHER_MEASURES = ("mean_rain_mm", "max_gust_ms", "heavy_rain_hours", "station_count")


def load_state_weather(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Load rainfall, gusts and heavy-rain hours per state-month from one year's station files."""
    return checked_state_weather(
        read_year_files(spark, data_dir, year), year, heavy_rain_mm
    ).rows


def station_month_weather(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Return total rainfall, maximum gust and heavy-rain hours per station and month."""
    return aggregate_station_months(
        _hourly_totals(station_files(spark, data_dir, year), heavy_rain_mm)
    )


def weather_coverage(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count a year's found and rejected station files, and the states and state-months covered."""
    file_months = aggregate_file_months(station_files(spark, data_dir, year))
    path = col("file_path")
    is_valid = is_valid_weather_total()
    return file_months.agg(
        count_distinct(path).alias("files_found"),
        count_distinct(when(isnotnull("reason"), path)).alias("files_rejected"),
        count_distinct(when(is_valid, col("state"))).alias("state_count"),
        count_distinct(when(is_valid, col("state")), "month").alias("state_months"),
    )


def state_weather(files: DataFrame, heavy_rain_mm: float = HEAVY_RAIN_MM) -> DataFrame:
    """Compute monthly state weather, ignoring readings outside each file's folder year."""
    return aggregate_state_months(
        aggregate_station_months(_hourly_totals(files, heavy_rain_mm))
    )


def checked_state_weather(
    files: DataFrame, year: int, heavy_rain_mm: float, skipped_dir: str | None = None
) -> Lookup:
    """Compute monthly state weather from whole files and report skipped files in the same pass.

    The rows match ``state_weather``. For the report, each skipped file is kept as a
    separate group through both aggregations.
    """
    skip_columns = ["file_path", "reason"]
    is_skipped = isnotnull("reason")
    station_months = (
        _hourly_totals(distribute_station_files(files), heavy_rain_mm)
        .filter(is_valid_weather_total() | is_skipped)
        .withColumn("file_path", when(is_skipped, col("file_path")))
        .groupBy(*skip_columns, *STATION_COLUMNS, "year", "month")
        .agg(*_total_aggs())
    )
    lookup = Lookup.of(
        aggregate_state_months(station_months, apart_by=skip_columns),
        rows=count_if(~is_skipped),
        states=size(collect_set(when(~is_skipped, xxhash64("state")))),
    )
    file_count = require_readable(files, lookup.rows, year, skipped_dir)
    metrics = lookup.metrics
    log.info(
        "Weather: %d files, %d states, %d state-months",
        file_count,
        metrics["states"],
        metrics["rows"],
    )
    return replace(lookup, rows=lookup.rows.filter(~is_skipped).drop(*skip_columns))


def covered_state_months(files: DataFrame) -> DataFrame:
    """Return the state-month keys of ``state_weather`` without parsing rain or gusts."""
    totals = _hourly_totals(files, HEAVY_RAIN_MM)
    return totals.filter(is_valid_weather_total()).select(*STATE_MONTH_KEYS).distinct()


def aggregate_file_months(
    files: DataFrame, heavy_rain_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Aggregate by file and month. A file with no usable readings gets a row with a null month."""
    keys = ("file_path", "reason", *STATION_COLUMNS, "year", "month")
    return _hourly_totals(files, heavy_rain_mm).groupBy(*keys).agg(*_total_aggs())


def aggregate_station_months(totals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate hourly or per-file totals by station and month. All-null rainfall sums to 0."""
    return (
        totals.filter(is_valid_weather_total())
        .groupBy(*STATION_COLUMNS, "year", "month")
        .agg(
            *_total_aggs(), *(column.alias(name) for name, column in extra_aggs.items())
        )
    )


def aggregate_state_months(
    station_months: DataFrame, apart_by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate station totals by state, month and any ``apart_by`` columns.

    Rainfall is averaged, heavy-rain hours are summed and stations are counted by distinct name.
    """
    return station_months.groupBy(*STATE_MONTH_KEYS, *apart_by).agg(
        avg("total_rain_mm").alias("mean_rain_mm"),
        F.max("max_gust_ms").alias("max_gust_ms"),
        F.sum("heavy_rain_hours").alias("heavy_rain_hours"),
        count_distinct("station").alias("station_count"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )


def is_valid_weather_total() -> Column:
    """Check that a total has all station identifiers and a month within its folder year."""
    has_station_ids = (
        isnotnull("state") & isnotnull("station") & isnotnull("station_code")
    )
    return has_station_ids & isnotnull("month")


def _hourly_totals(files: DataFrame, heavy_rain_mm: float) -> DataFrame:
    """Map each reading to a one-hour total so that every level can use the same aggregations."""
    return hourly_readings(inspect_files(files), keep_every_file=True).select(
        "file_path",
        "reason",
        *STATION_COLUMNS,
        col("folder_year").alias("year"),
        when(col("year") == col("folder_year"), col("month")).alias("month"),
        col("rain_mm").alias("total_rain_mm"),
        col("gust_ms").alias("max_gust_ms"),
        when(col("rain_mm") >= heavy_rain_mm, 1).otherwise(0).alias("heavy_rain_hours"),
    )


def _total_aggs() -> list[Column]:
    return [
        sum_or_zero("total_rain_mm").alias("total_rain_mm"),
        F.max("max_gust_ms").alias("max_gust_ms"),
        F.sum("heavy_rain_hours").alias("heavy_rain_hours"),
    ]
