"""Join coverage and referential integrity checks across the four sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.functions.statistics import sum_or_zero
from gridgauge.plans.outage_parts import OutageParts
from gridgauge.plans.outage_table import LOOKUP_MISSES, warn_on_lookup_misses
from gridgauge.plans.weather import covered_state_months
from gridgauge.sources.population import load_population
from gridgauge.sources.stations import station_files
from gridgauge.storage.workspace import materialize

# Maps each kind of unmatched key to (key column, whether the key is on the crosswalk side).
UNMATCHED_KINDS = {
    "set_without_link": ("set_id", False),
    "link_without_set": ("set_id", True),
    "code_without_population": ("municipality_code", True),
    "population_without_link": ("municipality_code", False),
    "state_without_weather": ("state", True),
}


def join_miss_audit(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count outage rows missing municipality, population or weather data, and warn about them."""
    parts = OutageParts(spark, data_dir, year)
    report_counts_df = (
        parts.reports().groupBy("set_id", "month").agg(count("*").alias("reports"))
    )
    # Only whether each lookup matched matters, so pre-aggregate the links by their match flags.
    match_flags = [
        when(isnotnull(name), True).alias(name)
        for name in ("municipality_code", "population")
    ]
    links_df = (
        parts.links()
        .groupBy("set_id", "state", *match_flags)
        .agg(F.sum("copies").alias("copies"))
    )
    coverage_df = covered_state_months(station_files(spark, data_dir, year))
    weather_df = coverage_df.withColumn("mean_rain_mm", lit(True))
    joined_df = report_counts_df.join(links_df, "set_id", "left").join(
        weather_df, ["state", "month"], "left"
    )
    audit_df = materialize(
        joined_df.agg(
            sum_or_zero(_outage_row_count()).alias("row_count"),
            *(
                sum_or_zero(when(isnull(column), _outage_row_count())).alias(kind)
                for kind, (column, _) in LOOKUP_MISSES.items()
            ),
        )
    )
    warn_on_lookup_misses(audit_df.first().asDict())
    return audit_df


def output_summary(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count the rows, distinct indicators and distinct states in the outage table."""
    parts = OutageParts(spark, data_dir, year)
    report_counts_df = (
        parts.reports().groupBy("set_id", "indicator").agg(count("*").alias("reports"))
    )
    return report_counts_df.join(parts.state_copies(), "set_id", "left").agg(
        sum_or_zero(_outage_row_count()).alias("row_count"),
        count_distinct("indicator").alias("indicator_count"),
        count_distinct("state").alias("state_count"),
    )


def unmatched_join_keys(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find join keys that are in the crosswalk but missing from another source, or vice versa.

    Set IDs, municipality codes and states are unioned into a single aggregation, so each source
    is read once and no join is needed.
    """
    parts = OutageParts(spark, data_dir, year)

    def unpivot_keys(
        source_df: DataFrame, columns: list[str], is_crosswalk: bool = False
    ) -> DataFrame:
        keys_df = source_df.unpivot([], columns, "key_column", "key_value").dropna()
        return keys_df.withColumn("is_crosswalk", lit(is_crosswalk))

    all_keys_df = (
        unpivot_keys(
            parts.crosswalk(),
            ["set_id", "municipality_code", "state"],
            is_crosswalk=True,
        )
        .union(unpivot_keys(parts.reports(), ["set_id"]))
        .union(unpivot_keys(load_population(spark, data_dir), ["municipality_code"]))
        .union(unpivot_keys(parts.weather(), ["state"]))
    )
    key_counts_df = all_keys_df.groupBy("key_column", "key_value").agg(
        count("*").alias("row_count"), count_if("is_crosswalk").alias("links")
    )

    def is_unmatched(column: str, in_crosswalk: bool) -> Column:
        expected_links = col("row_count") if in_crosswalk else 0
        return (col("key_column") == column) & (col("links") == expected_links)

    kind = coalesce(
        *(when(is_unmatched(*spec), kind) for kind, spec in UNMATCHED_KINDS.items())
    )
    return key_counts_df.select(kind.alias("kind"), "key_value", "row_count").dropna(
        subset="kind"
    )


def _outage_row_count() -> Column:
    """Return the outage table row count after the fan-out of left-joining reports to links."""
    return col("reports") * coalesce("copies", lit(1))
