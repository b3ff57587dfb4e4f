"""Backfill of the outage table for all years, partitioned by year."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if, isnull

from gridgauge.defaults import HEAVY_RAIN_MM, INDICATORS, REPORT_YEARS
from gridgauge.operators.joins import Lookup
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.outage_table import (
    OUTAGE_COLUMNS,
    OUTAGE_SCHEMA,
    OutageLookups,
    SourcePaths,
    rebalance_for_write,
)
from gridgauge.plans.weather import state_weather
from gridgauge.sources.indicators import read_indicators, select_indicators
from gridgauge.sources.stations import distribute_station_files, read_station_archive
from gridgauge.storage import filesystem
from gridgauge.storage.tables import AppendOnlyTable
from gridgauge.storage.workspace import new_scratch_path

log = logging.getLogger(__name__)


def backfill_outage_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the outage table and return a summary by year, month and indicator."""
    sources = SourcePaths.in_folder(spark, data_dir)
    outages_df = backfill(
        spark, sources, output_dir or new_scratch_path(spark, "outage-years")
    )
    return outages_df.groupBy("year", "month", "indicator").agg(
        count("*").alias("row_count"),
        F.sum("value").alias("value_sum"),
        count_distinct("set_id").alias("set_count"),
        count_if(isnull("mean_rain_mm")).alias("rows_without_weather"),
        avg("mean_rain_mm").alias("mean_rain_mm"),
    )


def backfill(
    spark: SparkSession,
    sources: SourcePaths,
    table_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    rebuild: bool = False,
    indicators: Sequence[str] = INDICATORS,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Build the incomplete partitions in ``years`` (all with ``rebuild``) and return the table.

    Each year is committed independently, so an interrupted run keeps its progress. Empty years
    are also marked complete, so rerunning a finished backfill does not read any source.
    """
    partition_dirs = {year: f"{table_dir}/year={year}" for year in years}
    pending_years = [
        y
        for y in years
        if rebuild or not filesystem.has_marker(spark, partition_dirs[y])
    ]

    def read_weather() -> Lookup:
        files_df = read_station_archive(spark, sources.station_files, pending_years)
        return Lookup.of(
            state_weather(distribute_station_files(files_df), heavy_rain_mm)
        )

    def stage_reports() -> AppendOnlyTable:
        """Parse the source once and stage it by year, so each year reads only its own partition."""
        raw_df = read_indicators(spark, sources.indicator_rows, dated=False)
        reports_df = select_indicators(raw_df, pending_years, indicators)
        staging_dir = new_scratch_path(spark, "reports")
        rebalance_for_write(reports_df).write.partitionBy("year").parquet(staging_dir)
        return AppendOnlyTable(spark, staging_dir, reports_df.schema.toDDL(), "year")

    def write_partition(year: int) -> None:
        if str(year) in staging_table.partitions() or filesystem.exists(
            spark, partition_dirs[year]
        ):
            outages_df = lookups.attach(staging_table.read([year])).drop("year")
            outages_df.write.mode("overwrite").parquet(partition_dirs[year])
            log.info("Stored the outage table of %d", year)
        filesystem.write_marker(spark, partition_dirs[year])

    if pending_years:
        lookups, staging_table = run_concurrently(
            spark,
            lambda: OutageLookups.load(spark, sources, read_weather),
            stage_reports,
        )
        run_concurrently(
            spark, *(partial(write_partition, year) for year in pending_years)
        )
    return (
        AppendOnlyTable(spark, table_dir, OUTAGE_SCHEMA, "year")
        .read()
        .select(*OUTAGE_COLUMNS)
    )
