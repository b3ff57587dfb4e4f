"""Ingest subsequent deliveries of indicator reports: CSV files whose headers may differ.

Spark's CSV reader applies one header to a whole directory and fails on a file with a missing
column, so this module splits each file into records and fields and parses it by its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    when,
)

from gridgauge.functions.cells import find_header_index
from gridgauge.functions.text import strip
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.sources.delimited import UTF_8
from gridgauge.sources.files import read_files, report_skipped_files
from gridgauge.sources.indicators import HEADERS, OPTIONAL_COLUMNS, parse_reports
from gridgauge.sources.layout import source_path
from gridgauge.sources.pieces import TextFormat, distribute_files

EXTENSIONS = ("csv", "CSV")

# A field is zero or more quoted segments (an escaped quote joins two), then unquoted text.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^;\r\n]++|\r(?!\n))*+'
_FIELDS_PATTERN = f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"
# A record cannot start at a leading byte-order mark, an empty line or the end of the file.
_RECORD_PATTERN = r"(?!\A\x{FEFF}|\r?\n|\z)" + _FIELDS_PATTERN
_LINE_PATTERN = _FIELDS_PATTERN + r"(?:\r?\n|\z)"

DELIVERY_FORMAT = TextFormat(
    UTF_8, head=r"\x{FEFF}?(?:\r?\n)*+" + _LINE_PATTERN, record=_LINE_PATTERN
)


def ingest_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered record into a typed report with its source file path."""
    return parse_reports(load_delivery_rows(spark, data_dir), keep=["file_path"])


def load_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery rows from a data directory."""
    return read_deliveries(spark, source_path(spark, data_dir, "indicator_files"))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or landed file table into raw indicator rows, reporting skipped files."""
    files = inspect_deliveries(
        distribute_files(read_files(spark, path, EXTENSIONS), DELIVERY_FORMAT)
    )
    report_skipped_files(
        files.select("file_path", "reason").distinct(), "indicator files"
    )
    return split_deliveries(files)


def inspect_deliveries(
    files: DataFrame, optional: Sequence[str] = OPTIONAL_COLUMNS
) -> DataFrame:
    """Return one row per file with its text, column indexes and skip ``reason``, if any."""
    text = col("file_bytes").cast("string")
    first_record = regexp_substr(text, lit(_RECORD_PATTERN))
    header = transform(_split_fields(first_record), lambda name: strip(_unquote(name)))
    with_header = with_columns_no_pushdown(files, header=header)
    with_indexes = with_header.select(
        "file_path",
        "header",
        text.alias("text"),
        *(_header_position(name).alias(column) for column, name in HEADERS.items()),
    )
    required = [column for column in HEADERS if column not in optional]
    reason = coalesce(
        when(~is_valid_utf8("text"), "not_utf8"),
        when(isnull("header"), "empty"),
        *(when(isnull(column), f"no_column_{HEADERS[column]}") for column in required),
    )
    return with_indexes.withColumn("reason", reason).drop("header")


def split_deliveries(inspected: DataFrame) -> DataFrame:
    """Explode valid files into one raw indicator row per data record, with its ``file_path``."""
    records = regexp_extract_all("text", lit(_RECORD_PATTERN), 0)
    rows = (
        inspected.filter(isnull("reason"))
        .select("file_path", *HEADERS, posexplode(records).alias("number", "record"))
        .filter(col("number") > 0)
        .withColumn("fields", _split_fields(col("record")))
    )
    values = {column: _unquote(get("fields", column)) for column in HEADERS}
    return with_columns_no_pushdown(rows, **values).select("file_path", *HEADERS)


def record_count() -> Column:
    """Return the number of rows that ``split_deliveries`` produces for a valid inspected file."""
    return regexp_count("text", lit(_RECORD_PATTERN)) - 1


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(";")), lit(f"({_FIELD_PATTERN});"))


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes."""
    unquoted = regexp_replace(field, r'\A"|"("?)', "$1")
    return when(field.startswith('"'), unquoted).otherwise(field)


def _header_position(header_name: str) -> Column:
    return find_header_index(col("header"), lambda name: name == header_name)
