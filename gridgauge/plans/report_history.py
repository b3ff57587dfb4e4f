"""Report history per set: value revisions, label changes and missing months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    first,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from gridgauge.defaults import INDICATORS
from gridgauge.functions.dates import period_start
from gridgauge.functions.text import fold_text
from gridgauge.operators.runs import group_by_runs
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.plans.current_values import (
    read_current_series,
    reduce_reports,
    with_period,
)
from gridgauge.sources.indicators import indicator_rows, valid_reports


def indicator_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator revision with its publication date, old value and new value."""
    return reduce_reports(indicator_rows(spark, data_dir), _build_revisions)


def set_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of set name and utility, ignoring case, accents and padding."""
    monthly_labels = read_current_series(
        spark, data_dir, ["DEC"], with_labels=True
    ).select(
        "set_id",
        struct("set_name", "utility").alias("label"),
        period_start(col("period")).alias("valid_from"),
        lit(1).alias("month_count"),
    )
    # Merging identical raw labels first leaves far fewer to normalize.
    normalized_label = struct(
        fold_text(col("label.set_name")).alias("folded_name"),
        fold_text(col("label.utility")).alias("folded_utility"),
    )
    normalized_spans = with_columns_no_pushdown(
        _merge_spans_by_label(monthly_labels), label=normalized_label
    )
    is_labelled = (col("label.folded_name") != "") & (col("label.folded_utility") != "")
    versions = _merge_spans_by_label(normalized_spans.filter(is_labelled))
    return versions.select(
        "set_id",
        col("run").alias("version"),
        "label.*",
        "valid_from",
        lead("valid_from")
        .over(Window.partitionBy("set_id").orderBy("run"))
        .alias("valid_to"),
        "month_count",
    )


def missing_indicator_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more months between valid reports, per set and indicator."""
    series = (
        with_period(valid_reports(indicator_rows(spark, data_dir), INDICATORS))
        .groupBy("set_id", "indicator")
        .agg(sort_array(collect_set("period")).alias("periods"))
    )
    reported_periods = series.select(
        "*", posexplode("periods").alias("position", "period")
    )
    gap_start = col("period") + 1
    next_reported = get("periods", col("position") + 1)
    return reported_periods.filter(next_reported > gap_start).select(
        "set_id",
        "indicator",
        period_start(gap_start).alias("first_missing"),
        period_start(next_reported - 1).alias("last_missing"),
        (next_reported - gap_start).alias("month_count"),
    )


def _build_revisions(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_values = reports.groupBy(*keys, "published_on").agg(
        F.max("value").alias("new_value")
    )
    history_window = Window.partitionBy(*keys).orderBy("published_on")
    # Null dates sort first, so requiring a previous date excludes undated old and new values.
    changes = daily_values.withColumns(
        {
            "previous_published_on": lag("published_on").over(history_window),
            "old_value": lag("new_value").over(history_window),
        }
    ).filter(
        isnotnull("previous_published_on") & (col("new_value") != col("old_value"))
    )
    return changes.select(
        *keys,
        row_number().over(history_window).cast("long").alias("revision"),
        "published_on",
        "previous_published_on",
        "old_value",
        "new_value",
    )


def _merge_spans_by_label(spans: DataFrame) -> DataFrame:
    """Merge each set's consecutive spans that have the same ``label``."""
    label = col("label")
    return group_by_runs(
        spans, ["set_id"], "valid_from", lambda window: lag(label).over(window) == label
    ).agg(
        first(label).alias("label"),
        F.min("valid_from").alias("valid_from"),
        F.sum("month_count").alias("month_count"),
    )
