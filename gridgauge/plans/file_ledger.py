"""An audit table of source files, with their validation status, rejection reason and row count."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, regexp_replace, when

from gridgauge.operators.tasks import run_concurrently
from gridgauge.sources import deliveries, population, stations, workbooks
from gridgauge.sources.files import read_all_files
from gridgauge.sources.indicators import OPTIONAL_IF_UNDATED
from gridgauge.sources.layout import source_path
from gridgauge.sources.pieces import distribute_files
from gridgauge.storage.tables import overwrite_table
from gridgauge.storage.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

STATUSES = ("usable", "skipped", "ignored")


def source_file_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status, reason and row count of each station, indicator and population file."""
    validators = {
        "station_files": _validate_station_files,
        "indicator_files": _validate_deliveries,
        "regional_workbooks": _validate_workbooks,
    }

    def build_entries(source: str) -> DataFrame:
        files = read_all_files(spark, source_path(spark, data_dir, source))
        validation_df = (
            validators[source](files)
            .groupBy("file_path")
            .agg(F.max("reason").alias("reason"), F.sum("rows").alias("rows"))
        )
        is_usable = isnull("reason") & isnotnull("rows")
        unused_status = when(isnull("reason"), "ignored").otherwise("skipped")
        status = when(is_usable, "usable").otherwise(unused_status)
        return materialize(
            files.join(validation_df, "file_path", "left").select(
                lit(source).alias("source"),
                "file_path",
                "size_bytes",
                status.alias("status"),
                "reason",
                when(is_usable, col("rows")).alias("row_count"),
            )
        )

    entry_dfs = run_concurrently(
        spark, *(partial(build_entries, source) for source in validators)
    )
    target_dir = output_dir or new_scratch_path(spark, "ledger")
    ledger_df = overwrite_table(
        reduce(DataFrame.union, entry_dfs), f"{target_dir}/source_files"
    )
    counts = {
        row[:2]: row["count"]
        for row in ledger_df.groupBy("source", "status").count().collect()
    }
    for source in validators:
        status_counts = [counts.get((source, status), 0) for status in STATUSES]
        log.info(
            "%s: %d files found, %d usable, %d skipped, %d ignored",
            source,
            sum(status_counts),
            *status_counts,
        )
    return ledger_df


def _validate_station_files(files: DataFrame) -> DataFrame:
    """Return one or more rows per file with ``reason`` (if any) and ``rows``, as all validators do."""
    splits_df = stations.inspect_files(
        stations.distribute_station_files(stations.filter_station_files(files))
    )
    return splits_df.select("file_path", "reason", stations.line_count().alias("rows"))


def _validate_deliveries(files: DataFrame) -> DataFrame:
    splits_df = distribute_files(files, deliveries.DELIVERY_FORMAT)
    return deliveries.inspect_deliveries(splits_df, OPTIONAL_IF_UNDATED).select(
        "file_path",
        regexp_replace("reason", "^no_column_.*", "missing_column").alias("reason"),
        deliveries.record_count().alias("rows"),
    )


def _validate_workbooks(files: DataFrame) -> DataFrame:
    sheet_rows_df = materialize(workbooks.extract_sheet_rows(distribute_files(files)))
    valid_df, reasons_df = population.extract_tables_and_rejections(sheet_rows_df)
    reason = col("reason")
    normalized_reason = (
        when(reason == "no_cells", "no_header")
        .when(reason.isin("no_header", "missing_column"), reason)
        .when(reason.isNotNull(), "unreadable")
    )
    validation_df = reasons_df.select(
        "file_path", normalized_reason.alias("reason"), lit(0).alias("rows")
    )
    return validation_df.union(valid_df.select("file_path", lit(None), lit(1)))
