"""Read the weather archive: one directory per year, with one Latin-1 file per station.

Each file has eight ``KEY:;value`` metadata lines, a header, and then one line per hour. Column
order varies between files, so column positions are resolved from each file's header.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    month,
    regexp_extract,
    regexp_substr,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from gridgauge.defaults import YEAR
from gridgauge.errors import SourceError
from gridgauge.functions.cells import extract_metadata_value, find_header_index
from gridgauge.functions.dates import (
    to_epoch_hour,
    parse_date,
    parse_hour_of_day,
    epoch_hour_to_timestamp,
)
from gridgauge.functions.numbers import parse_measure
from gridgauge.functions.reuse import built_once
from gridgauge.functions.text import strip
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.operators.tasks import run_concurrently
from gridgauge.sources.delimited import LATIN_1
from gridgauge.sources.files import (
    glob_alternation,
    path_suffix,
    read_files,
    read_landed_files,
    report_skipped_files,
    scan_files,
)
from gridgauge.sources.layout import is_landed, require_path, source_path
from gridgauge.sources.pieces import TextFormat, distribute_files
from gridgauge.storage import filesystem

EXTENSIONS = ("csv", "CSV")
PREAMBLE_LINES = 8

_HEADER_PROBE_BYTES = 2048
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n|\z)"
STATION_FORMAT = TextFormat(
    LATIN_1, head=f"(?:{_LINE_PATTERN}){{{PREAMBLE_LINES + 1}}}", record=_LINE_PATTERN
)

# Map each output column name to its metadata key in the preamble.
TEXT_KEYS = {
    "region": "REGIAO",
    "state": "UF",
    "station": "ESTACAO",
    "station_code": "CODIGO (WMO)",
}
MEASURE_KEYS = {
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "altitude_m": "ALTITUDE",
}

# Regexes that identify each column by its trimmed header name.
COLUMN_PATTERNS = {
    "date_position": r"\AData\z",
    "hour_position": r"(?i)\AHora UTC\z",
    "rain_position": r"(?i)PRECIPITA",
    "gust_position": r"(?i)RAJADA",
}

STATION_COLUMNS = ("state", "station", "station_code")


def load_station_readings(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load typed, unfiltered hourly readings from one year's readable station files."""
    files = read_year_files(spark, data_dir, year)
    require_readable(files, inspect_files(files), year)
    return hourly_readings(inspect_files(distribute_station_files(files))).select(
        "file_path",
        *STATION_COLUMNS,
        "year",
        "month",
        epoch_hour_to_timestamp(col("hour")).alias("observed_at"),
        "rain_mm",
        "gust_ms",
    )


def rejected_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable station files across all years, with their rejection reasons."""
    files = inspect_files(read_archive_files(spark, data_dir))
    return files.filter(isnotnull("reason")).select("file_path", "reason")


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station metadata from the preamble of each readable file."""
    files = inspect_files(read_archive_files(spark, data_dir)).filter(isnull("reason"))
    return files.select("file_path", "folder_year", *TEXT_KEYS, *MEASURE_KEYS)


def station_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, hour, rain and gust column positions for each readable file."""
    files = inspect_files(read_archive_files(spark, data_dir)).filter(isnull("reason"))
    return files.select(
        "file_path",
        size(array_remove("header", "")).alias("named_columns"),
        *COLUMN_PATTERNS,
        get("header", "rain_position").alias("rain_header"),
    )


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station files for all years from ``data_dir``, one row per file."""
    return read_station_archive(spark, source_path(spark, data_dir, "station_files"))


def station_files(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read and distribute one year's station files for parsing. Large files may be chunked."""
    return distribute_station_files(read_year_files(spark, data_dir, year))


def read_year_files(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read the station files for one year from ``data_dir``, one row per file."""
    return read_station_files(
        spark, source_path(spark, data_dir, "station_files"), year
    )


def distribute_station_files(files: DataFrame) -> DataFrame:
    """Distribute station files across tasks, splitting large files into chunks."""
    return distribute_files(files, STATION_FORMAT)


def read_station_files(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read one year's files from a landed table, a raw archive or a raw year directory."""
    if is_landed(path):
        return read_station_archive(spark, path, [year])
    return prefix_year_folder(
        read_files(spark, resolve_year_folder(spark, path, year), EXTENSIONS), year
    )


def read_station_archive(
    spark: SparkSession, path: str, years: Sequence[int] = ()
) -> DataFrame:
    """Read the files for ``years`` (all by default) from a landed table or raw year directories."""
    if is_landed(path):
        return filter_station_files(read_landed_files(spark, path), years)
    require_path(spark, path)
    year_glob = glob_alternation(years) if years else "[0-9]" * 4
    return scan_files(
        spark,
        f"{path}/{year_glob}",
        f"*.{glob_alternation(EXTENSIONS)}",
        path_suffix(2),
    )


def resolve_year_folder(spark: SparkSession, path: str, year: int) -> str:
    """Return the year's subdirectory in a raw archive if it exists, otherwise ``path``."""
    return f"{path}/{year}" if filesystem.exists(spark, f"{path}/{year}") else path


def prefix_year_folder(files: DataFrame, year: int) -> DataFrame:
    """Prefix file names with the year directory to form archive-relative paths."""
    return files.withColumn("file_path", concat(lit(f"{year}/"), "file_path"))


def filter_station_files(files: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Keep only CSV files directly under a year directory, optionally limited to ``years``."""
    path = col("file_path")
    if years:
        files = files.filter(
            reduce(operator.or_, (path.startswith(f"{year}/") for year in years))
        )
    return files.filter(
        path.rlike(rf"\A[0-9]{{4}}/[^/]*\.(?:{'|'.join(EXTENSIONS)})\z")
    )


def inspect_files(files: DataFrame, preamble_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Return one row per file with its metadata, column positions, body and any skip ``reason``."""
    head_df = with_columns_no_pushdown(
        files, head=_head(col("file_bytes"), preamble_lines + 1)
    )
    head, parts = col("head"), col("parts")
    header_line = get(parts, preamble_lines)
    after_header = get(parts, preamble_lines + 1)
    sections_df = with_columns_no_pushdown(
        head_df, parts=split(head, r"\r\n?|\n")
    ).select(
        "file_path",
        substring("file_path", 1, 4).try_cast("long").alias("folder_year"),
        (head == "").alias("is_empty"),
        # A trailing newline does not count as an extra line.
        (after_header.isNull() & (header_line.isNull() | (header_line == ""))).alias(
            "is_short"
        ),
        array_join(F.slice(parts, 1, preamble_lines), "\n").alias("preamble"),
        transform(split(header_line, ";"), strip).alias("header"),
        decode(substr("file_bytes", length(head) + 1), LATIN_1).alias("body"),
    )
    skip_reason = (
        when(col("is_empty"), "empty")
        .when(col("is_short"), "too_short")
        .when(isnull("rain_position"), "no_rain_column")
        .when(isnull("gust_position"), "no_gust_column")
        .when(isnull("date_position"), "no_date_column")
    )
    inspected_df = with_columns_no_pushdown(
        sections_df, **_column_positions()
    ).withColumns({**_parse_metadata(), "reason": skip_reason})
    return inspected_df.drop("is_empty", "is_short", "preamble")


def hourly_readings(inspected: DataFrame, keep_every_file: bool = False) -> DataFrame:
    """Parse readable files into one typed row per line, with ``hour`` as an epoch hour.

    With ``keep_every_file``, blank lines and files without readings produce a row of nulls, so
    all files can be accounted for in a single pass.
    """
    lines = when(isnull("reason"), _split_lines(col("body")))
    metadata_cols = ("file_path", "folder_year", "reason", *STATION_COLUMNS)
    lines_df = inspected.select(
        *metadata_cols, *COLUMN_PATTERNS, explode_outer(lines).alias("line")
    )
    if not keep_every_file:
        lines_df = lines_df.filter(strip(col("line")) != "")
    parsed_cols = _parsed_cells()
    readings_df = with_columns_no_pushdown(
        lines_df.withColumn("cells", split("line", ";")), day=parsed_cols["day"]
    )
    return readings_df.select(
        *metadata_cols,
        F.year("day").cast("long").alias("year"),
        month("day").cast("long").alias("month"),
        *(parsed_cols[name].alias(name) for name in ("hour", "rain_mm", "gust_ms")),
    )


def line_count() -> Column:
    """Count the rows that ``hourly_readings`` produces for an inspected, readable file."""
    return size(F.filter(_split_lines(col("body")), lambda line: strip(line) != ""))


def require_readable(
    files: DataFrame,
    validation_df: DataFrame,
    year: int,
    skipped_dir: str | None = None,
) -> int:
    """Report skipped files and return the total file count. Raise if no file is readable.

    ``validation_df`` has one row for each skipped file, with its ``file_path`` and ``reason``.
    """
    file_count, skipped_count = run_concurrently(
        files.sparkSession,
        files.count,
        lambda: report_skipped_files(validation_df, "station files", skipped_dir),
    )
    if skipped_count == file_count:
        raise SourceError(
            f"No readable station file for {year}: {file_count} found, all skipped."
        )
    return file_count


def _head(content: Column, num_lines: int) -> Column:
    """Extract a file's first lines, decoding it fully only if the header probe is too short."""
    head_pattern = rf"\A(?>(?:{_LINE_PATTERN}){{{num_lines}}})"
    probe_text = decode(substring(content, 1, _HEADER_PROBE_BYTES), LATIN_1)
    return coalesce(
        regexp_substr(probe_text, lit(head_pattern + r"(?!\z)")),
        regexp_extract(decode(content, LATIN_1), head_pattern, 0),
    )


def _split_lines(text: Column) -> Column:
    """Split text into lines. LF-only text uses a single-character split to avoid regex matching."""
    return when(text.contains("\r"), split(text, "[\r\n]+")).otherwise(
        split(text, "\n")
    )


@built_once
def _parse_metadata() -> dict[str, Column]:
    preamble = col("preamble")
    text_cols = {
        name: extract_metadata_value(preamble, key) for name, key in TEXT_KEYS.items()
    }
    measure_cols = {
        name: extract_metadata_value(preamble, key)
        for name, key in MEASURE_KEYS.items()
    }
    return text_cols | {
        name: parse_measure(text) for name, text in measure_cols.items()
    }


@built_once
def _column_positions() -> dict[str, Column]:
    def find_position(pattern: str) -> Column:
        return find_header_index(col("header"), lambda name: name.rlike(pattern))

    return {name: find_position(pattern) for name, pattern in COLUMN_PATTERNS.items()}


@built_once
def _parsed_cells() -> dict[str, Column]:
    return {
        "day": parse_date(get("cells", "date_position")),
        "hour": to_epoch_hour(
            col("day"), parse_hour_of_day(get("cells", "hour_position"))
        ),
        "rain_mm": parse_measure(get("cells", "rain_position")),
        "gust_ms": parse_measure(get("cells", "gust_position")),
    }
