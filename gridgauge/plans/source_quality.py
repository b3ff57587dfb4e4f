"""Data quality checks for issues that pass format validation but still distort the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    day,
    explode,
    greatest,
    isnotnull,
    last_day,
    least,
    length,
    sha2,
    struct,
    substring_index,
    when,
)

from gridgauge.defaults import INDICATORS
from gridgauge.functions.dates import period_start
from gridgauge.functions.statistics import ratio_if_positive
from gridgauge.operators.joins import splittable_join
from gridgauge.plans.current_values import (
    MEASURE_COLUMNS,
    reduce_reports,
    read_set_months,
    with_period,
)
from gridgauge.plans.outage_parts import OutageParts
from gridgauge.sources.indicators import indicator_rows
from gridgauge.sources.population import load_regional_population
from gridgauge.sources.stations import read_archive_files
from gridgauge.storage.workspace import materialize

# A value is late if it is first published more than this many days after the end of its month.
DUE_WITHIN_DAYS = 31


def inconsistent_set_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per set, month and violated consistency rule, with that month's measures."""
    duration = col("dec_value")
    frequency = col("fec_value")
    violation_conditions = {
        "negative_figure": least(*MEASURE_COLUMNS.values()) < 0,
        "external_hours_exceed_total": col("decxn_value") > duration,
        "external_outages_exceed_total": col("fecxn_value") > frequency,
        "hours_without_outages": (duration > 0) & (frequency == 0),
        "longer_than_the_month": duration
        > 24 * day(last_day(period_start(col("period")))),
        "outages_without_consumers": (frequency > 0) & (col("consumers") == 0),
    }
    violated_rule = explode(
        array(
            *(when(condition, rule) for rule, condition in violation_conditions.items())
        )
    )
    return (
        read_set_months(spark, data_dir)
        .select(
            "set_id",
            "year",
            "month",
            violated_rule.alias("rule"),
            *MEASURE_COLUMNS.values(),
        )
        .dropna(subset="rule")
    )


def utility_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publication delays and the number of revised values per utility and year.

    Each value is attributed to the utility that published it first, with ties broken by name.
    """
    publisher = when(isnotnull("utility"), struct("published_on", "utility"))

    def summarize_publications(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
        dated_reports = reports.dropna(subset="published_on")
        return dated_reports.groupBy(*keys).agg(
            F.min(publisher)["utility"].alias("utility"),
            F.min("published_on").alias("first_published"),
            (F.min("value") != F.max("value")).alias("was_changed"),
        )

    raw_rows = indicator_rows(spark, data_dir)
    publications = reduce_reports(raw_rows, summarize_publications, INDICATORS).dropna(
        subset="utility"
    )
    delay_days = datediff("first_published", last_day(period_start(col("period"))))
    return (
        with_period(publications)
        .groupBy("utility", "year")
        .agg(
            count("*").alias("figure_count"),
            avg(delay_days).alias("mean_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(delay_days > DUE_WITHIN_DAYS).alias("late_figures"),
            count_if("was_changed").alias("changed_figures"),
        )
    )


def duplicate_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical station files within a folder, which double-count rainfall."""
    content_keys = ["folder", "digest"]
    # Only digests are shuffled, never the file contents.
    digests = materialize(
        read_archive_files(spark, data_dir)
        .filter(length("file_bytes") > 0)
        .select(
            "file_path",
            substring_index("file_path", "/", 1).alias("folder"),
            sha2("file_bytes", 256).alias("digest"),
        )
    )
    originals = digests.groupBy(content_keys).agg(
        F.min("file_path").alias("original_path"), count("*").alias("copies")
    )
    return (
        splittable_join(digests, originals, content_keys)
        .filter(col("file_path") != col("original_path"))
        .select("file_path", "original_path", "copies")
    )


def regional_population_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's regional-office population figures with the national figure."""
    regional_stats = (
        load_regional_population(spark, data_dir)
        .dropna(subset="municipality_code")
        .groupBy("municipality_code")
        .agg(
            count("*").alias("regional_figures"),
            F.min("population").alias("lowest_regional"),
            F.max("population").alias("highest_regional"),
        )
    )
    national, regional_min, regional_max = map(
        col, ("population", "lowest_regional", "highest_regional")
    )
    max_abs_diff = greatest(national - regional_min, regional_max - national)
    municipalities = OutageParts(spark, data_dir).municipalities()
    return regional_stats.join(municipalities, "municipality_code", "left").select(
        *regional_stats.columns,
        national.alias("national_population"),
        ratio_if_positive(max_abs_diff, national).alias("widest_relative_gap"),
    )
