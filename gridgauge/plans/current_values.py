"""The current value for each set, indicator and month, after applying corrections.

Deduplication bounds each set's series to the 120 months of the decade, so windows partitioned
by set are safe afterwards, regardless of how many raw reports the set has.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from gridgauge.functions.dates import to_period
from gridgauge.operators.grouping import ReduceFn, reduce_by_key
from gridgauge.operators.ordering import greatest_row
from gridgauge.sources.indicators import filter_by_years, indicator_rows, valid_reports

REPORT_KEY = ("set_id", "indicator", "year", "month")

# The latest publication takes precedence; the remaining columns break ties in this order.
PRECEDENCE_COLUMNS = ("published_on", "value", "utility", "set_name")
LATEST_REPORT_COLUMNS = ("value", "set_name", "utility", "published_on")

# Output column for each indicator, in the order used to coalesce the set's utility.
MEASURE_COLUMNS = {
    "DEC": "dec_value",
    "FEC": "fec_value",
    "DECXN": "decxn_value",
    "FECXN": "fecxn_value",
    "NumCon": "consumers",
}


def current_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report and the report count for each set, indicator and month."""
    return get_current_values(indicator_rows(spark, data_dir))


def set_month_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per set and month, with a column for each indicator's current value."""
    measures_df = read_set_months(spark, data_dir, with_utility=True)
    return measures_df.select(
        "set_id", "year", "month", "utility", *MEASURE_COLUMNS.values()
    )


def reduce_reports(
    raw_df: DataFrame,
    reduce_fn: ReduceFn,
    indicators: Sequence[str] | None = None,
    years: int | Sequence[int] | None = None,
    keys: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Filter raw rows to valid reports and reduce them by key, with bounded task sizes."""

    def filter_reports(df: DataFrame) -> DataFrame:
        return valid_reports(
            df if years is None else filter_by_years(df, years), indicators
        )

    return reduce_by_key(raw_df, keys, reduce_fn, filter_reports)


def get_current_values(
    raw_df: DataFrame,
    indicators: Sequence[str] | None = None,
    years: int | Sequence[int] | None = None,
) -> DataFrame:
    """Deduplicate raw rows, keeping the latest valid report for each key."""
    deduplicate = partial(
        greatest_row, ranked_by=PRECEDENCE_COLUMNS, report_count=count("*")
    )
    latest_df = reduce_reports(raw_df, deduplicate, indicators, years)
    return latest_df.select(*REPORT_KEY, *LATEST_REPORT_COLUMNS, "report_count")


def read_current_series(
    spark: SparkSession,
    data_dir: str,
    indicators: Sequence[str],
    with_labels: bool = False,
) -> DataFrame:
    """Read the current values of the given indicators, adding a ``period`` column.

    Set names and utilities cannot affect a value, so they are read and shuffled only on request.
    """
    deduplicate = partial(
        greatest_row,
        ranked_by=PRECEDENCE_COLUMNS if with_labels else PRECEDENCE_COLUMNS[:2],
    )
    return with_period(
        reduce_reports(indicator_rows(spark, data_dir), deduplicate, indicators)
    )


def read_set_months(
    spark: SparkSession,
    data_dir: str,
    indicators: Sequence[str] = tuple(MEASURE_COLUMNS),
    years: int | Sequence[int] | None = None,
    with_utility: bool = False,
) -> DataFrame:
    """Read current values pivoted by indicator, for each set and month with at least one value."""
    report_struct = struct(*PRECEDENCE_COLUMNS[: 3 if with_utility else 2])

    # Deduplicate and pivot in a single aggregation.
    def pivot_latest(reports_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return reports_df.groupBy(*keys).agg(
            *(
                F.max(when(col("indicator") == code, report_struct)).alias(code)
                for code in indicators
            )
        )

    raw_df = indicator_rows(spark, data_dir)
    latest_df = reduce_reports(
        raw_df, pivot_latest, indicators, years, keys=("set_id", "year", "month")
    )
    columns = [col(f"{code}.value").alias(MEASURE_COLUMNS[code]) for code in indicators]
    if with_utility:
        columns.append(
            coalesce(*(f"{code}.utility" for code in indicators)).alias("utility")
        )
    return with_period(latest_df.select("set_id", "year", "month", *columns))


def with_period(df: DataFrame) -> DataFrame:
    """Add a ``period`` column derived from ``year`` and ``month``."""
    return df.withColumn("period", to_period(col("year"), col("month")))
