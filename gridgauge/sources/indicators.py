"""Read the monthly indicator file, which has one report per set, indicator and month."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from gridgauge.defaults import INDICATORS, REPORT_YEARS, YEAR
from gridgauge.functions.dates import parse_publication_date
from gridgauge.functions.numbers import parse_grouped_number, parse_whole_number
from gridgauge.functions.reuse import built_once
from gridgauge.functions.text import clean
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.sources.delimited import UTF_8, read_delimited
from gridgauge.sources.layout import is_landed, read_landed, require_path, source_path

log = logging.getLogger(__name__)

# Maps column names to source headers.
HEADERS = {
    "set_id": "IdeConjUndConsumidoras",
    "set_name": "DscConjUndConsumidoras",
    "utility": "SigAgente",
    "utility_tax_id": "NumCNPJ",
    "indicator_code": "SigIndicador",
    "year_text": "AnoIndice",
    "month_text": "NumPeriodoIndice",
    "value_text": "VlrIndiceEnviado",
    "published_text": "DatGeracaoConjuntoDados",
}
OPTIONAL_COLUMNS = ("utility_tax_id",)
# Optional columns for jobs that do not need to identify the latest report.
OPTIONAL_IF_UNDATED = (*OPTIONAL_COLUMNS, "published_text")

INDICATOR_COLUMNS = (
    "set_id",
    "set_name",
    "utility",
    "indicator",
    "year",
    "month",
    "value",
)
REPORT_COLUMNS = (*INDICATOR_COLUMNS, "published_on")


def load_indicators(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Load typed reports for the given year and indicators, without deduplicating."""
    rows = indicator_rows(spark, data_dir, dated=False)
    counts = filter_audit(rows, year, indicators).first()
    log_filter_counts(counts.rows_read, counts.rows_kept, year)
    return select_indicators(rows, year, indicators)


def indicator_filter_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Count the indicator rows read, dropped by each successive filter, and kept."""
    return filter_audit(indicator_rows(spark, data_dir, dated=False), year, indicators)


def indicator_rows(spark: SparkSession, data_dir: str, dated: bool = True) -> DataFrame:
    """Read the raw indicator rows from a data directory."""
    return read_indicators(spark, source_path(spark, data_dir, "indicator_rows"), dated)


def read_indicators(spark: SparkSession, path: str, dated: bool = True) -> DataFrame:
    """Read raw indicator rows from a landed table or from UTF-8 CSV."""
    if is_landed(path):
        return read_landed(spark, path, "indicator_rows")
    require_path(spark, path)
    return read_indicator_csv(spark, [path], dated)


def read_indicator_csv(
    spark: SparkSession, paths: Sequence[str], dated: bool = True
) -> DataFrame:
    """Read CSV files that share a header, requiring the publication date column if ``dated``."""
    optional = OPTIONAL_COLUMNS if dated else OPTIONAL_IF_UNDATED
    return read_delimited(spark, paths, HEADERS, UTF_8, optional)


def parse_reports(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and parse raw rows without dropping any. Columns in ``keep`` are passed through."""
    parsed = _parsed_columns()
    filter_columns = {
        name: parsed[name] for name in ("set_id", "indicator", "year", "month", "value")
    }
    # Leave the other columns as plain expressions so Spark can prune them when unused.
    columns = [
        name if name in filter_columns else parsed[name].alias(name)
        for name in REPORT_COLUMNS
    ]
    return with_columns_no_pushdown(rows, **filter_columns).select(*keep, *columns)


def select_indicators(
    rows: DataFrame,
    years: int | Sequence[int] = YEAR,
    indicators: Sequence[str] = INDICATORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse rows for the given years and indicators, keeping those with a valid month and value."""
    in_scope = filter_by_indicators(filter_by_years(rows, years), indicators)
    is_valid = col("month").between(1, 12) & col("value").isNotNull()
    return (
        parse_reports(in_scope, keep).filter(is_valid).select(*keep, *INDICATOR_COLUMNS)
    )


def filter_by_indicators(rows: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Filter raw rows to the given indicators, avoiding the cost of parsing the rest."""
    return rows.filter(_parsed_columns()["indicator"].isin(*indicators))


def filter_by_years(rows: DataFrame, years: int | Sequence[int]) -> DataFrame:
    """Filter raw rows to one or more years."""
    target_years = [years] if isinstance(years, int) else years
    # A predicate on the parsed year cannot be pushed down; one on the raw text can skip row groups.
    is_other_year = col("year_text").isin(
        [str(year) for year in REPORT_YEARS if year not in target_years]
    )
    return rows.filter(~is_other_year & _parsed_columns()["year"].isin(*target_years))


def valid_reports(
    rows: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Parse raw rows and return the valid reports of all years, optionally filtered by indicator."""
    in_scope = rows if indicators is None else filter_by_indicators(rows, indicators)
    reports = parse_reports(in_scope)
    return reports.filter(_rejection_reason(reports).isNull())


def get_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, each with its rejection ``reason``."""
    return with_columns_no_pushdown(
        rows, reason=_rejection_reason(_parsed_columns())
    ).dropna(subset="reason")


def filter_audit(rows: DataFrame, year: int, indicators: Sequence[str]) -> DataFrame:
    """Return one row of counts, attributing each dropped row to the first filter it fails."""
    parsed = _parsed_columns()
    outcome = (
        when(_is_false_or_null(parsed["year"] == year), "other_year")
        .when(
            _is_false_or_null(parsed["indicator"].isin(*indicators)), "other_indicator"
        )
        .when(_is_false_or_null(parsed["month"].isin(*range(1, 13))), "bad_month")
        .when(parsed["value"].isNull(), "bad_value")
        .otherwise("rows_kept")
    )
    outcomes = ("other_year", "other_indicator", "bad_month", "bad_value", "rows_kept")
    return rows.select(outcome.alias("fate")).agg(
        count("*").alias("rows_read"),
        *(count_if(col("fate") == name).alias(name) for name in outcomes),
    )


def log_filter_counts(rows_read: int, rows_kept: int, year: int) -> None:
    """Log the row counts before and after filtering."""
    log.info("Indicators: %d rows read, %d kept for %d", rows_read, rows_kept, year)


@built_once
def _parsed_columns() -> dict[str, Column]:
    return {
        "set_id": clean(col("set_id")),
        "set_name": clean(col("set_name")),
        "utility": clean(col("utility")),
        "indicator": clean(col("indicator_code")),
        "year": parse_whole_number(col("year_text")),
        "month": parse_whole_number(col("month_text")),
        "value": parse_grouped_number(col("value_text")),
        "published_on": parse_publication_date(col("published_text")),
    }


def _rejection_reason(parsed: DataFrame | Mapping[str, Column]) -> Column:
    return (
        when(_is_false_or_null(parsed["year"].isin(*REPORT_YEARS)), "bad_year")
        .when(parsed["indicator"].isNull(), "no_indicator")
        .when(_is_false_or_null(parsed["month"].isin(*range(1, 13))), "bad_month")
        .when(parsed["value"].isNull(), "bad_value")
        .when(parsed["set_id"].isNull(), "no_set")
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
