"""Split raw indicator rows into valid and quarantine tables, and reconcile the row counts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridgauge.errors import ReconciliationError
from gridgauge.operators.tasks import run_concurrently
from gridgauge.sources.indicators import get_invalid_rows, indicator_rows, valid_reports
from gridgauge.storage.tables import overwrite_table
from gridgauge.storage.workspace import new_scratch_path

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The two output tables: typed valid reports, and invalid raw rows with their ``reason``."""

    valid: DataFrame
    faulty: DataFrame


def quarantine_indicator_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid indicator rows to separate tables, and return the invalid rows."""
    target_dir = output_dir or new_scratch_path(spark, "indicator-reports")
    return quarantine(indicator_rows(spark, data_dir), target_dir).faulty


def quarantine(rows: DataFrame, output_dir: str) -> QuarantineResult:
    """Write both tables under ``output_dir``, and check their row counts sum to the input count."""
    spark = rows.sparkSession
    valid_df, invalid_df = run_concurrently(
        spark,
        lambda: overwrite_table(valid_reports(rows), f"{output_dir}/valid"),
        lambda: overwrite_table(get_invalid_rows(rows), f"{output_dir}/quarantine"),
    )
    input_count, valid_count, invalid_count = run_concurrently(
        spark, rows.count, valid_df.count, invalid_df.count
    )
    if valid_count + invalid_count != input_count:
        raise ReconciliationError(
            f"Read {input_count} rows but stored {valid_count} valid, {invalid_count} faulty."
        )
    log.info(
        "Reports: %d read, %d valid, %d set aside in %s",
        input_count,
        valid_count,
        invalid_count,
        output_dir,
    )
    return QuarantineResult(valid_df, invalid_df)
