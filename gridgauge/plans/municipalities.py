"""Analyses of the relationship between municipality population and outage duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, count, log, median, when

from gridgauge.defaults import INDICATORS, YEAR
from gridgauge.functions.statistics import correlation, ratio_if_positive, slope
from gridgauge.operators.joins import splittable_join
from gridgauge.plans.outage_parts import OutageParts, partial_mean_aggs, pooled_mean

# Inclusive lower bound of each population band.
POPULATION_BAND_LOWER_BOUNDS = (0, 5_000, 20_000, 100_000, 500_000)


def municipality_outage_profile(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each municipality's population and its sets' mean outage duration and frequency."""
    return municipality_profiles(OutageParts(spark, data_dir, year))


def population_vs_duration(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Correlate outage duration with population, using one observation per municipality."""
    population = col("population")
    duration = col("mean_dec")
    return _population_and_mean_dec(OutageParts(spark, data_dir, year)).agg(
        count("*").alias("municipality_count"),
        correlation(population, duration).alias("correlation"),
        slope(population, duration).alias("slope"),
        correlation(log(population), duration).alias("log_correlation"),
    )


def duration_by_population_band(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    band_starts: Sequence[int] = POPULATION_BAND_LOWER_BOUNDS,
) -> DataFrame:
    """Compute the mean and median outage duration for each population band."""
    population = col("population")
    band = array_max(
        array(*(when(population >= start, start) for start in band_starts))
    )
    # The exact median is safe here: rows with a population are limited to one workbook sheet.
    return (
        _population_and_mean_dec(OutageParts(spark, data_dir, year))
        .filter(population >= min(band_starts))
        .groupBy(band.cast("long").alias("band_start"))
        .agg(
            count("*").alias("municipality_count"),
            F.sum(population).alias("total_population"),
            avg("mean_dec").alias("mean_dec"),
            median("mean_dec").alias("median_dec"),
        )
    )


def municipality_outages(parts: OutageParts, indicators: Sequence[str]) -> DataFrame:
    """Compute set count, mean DEC and mean FEC per municipality from reports of ``indicators``."""
    set_partials = (
        parts.values(indicators)
        .groupBy("set_id")
        .agg(*partial_mean_aggs("DEC"), *partial_mean_aggs("FEC"))
    )
    set_municipalities = (
        parts.crosswalk().select("set_id", "municipality_code").dropna().distinct()
    )
    return (
        splittable_join(set_municipalities, set_partials, ["set_id"])
        .groupBy("municipality_code")
        .agg(
            count("*").alias("set_count"),
            pooled_mean("DEC").alias("mean_dec"),
            pooled_mean("FEC").alias("mean_fec"),
        )
    )


def municipality_profiles(
    parts: OutageParts, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Profile the municipalities served by a set that reported one of the indicators."""
    outages = municipality_outages(parts, indicators)
    return outages.join(parts.municipalities(), "municipality_code", "left").select(
        "municipality_code",
        "municipality_name",
        "population",
        "set_count",
        "mean_dec",
        "mean_fec",
        ratio_if_positive(col("mean_dec"), col("mean_fec")).alias("hours_per_outage"),
    )


def _population_and_mean_dec(parts: OutageParts) -> DataFrame:
    return (
        municipality_profiles(parts, ["DEC"]).select("population", "mean_dec").dropna()
    )
