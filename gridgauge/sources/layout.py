"""Data directory layout and source schemas.

A source is either landed, as ``NAME.parquet``, or raw in the publisher's format: the file
``NAME.csv`` or the directory ``NAME``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from gridgauge.errors import SourceError
from gridgauge.session import SETTINGS
from gridgauge.storage import filesystem

_BATCH_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "indicator_rows": (
        "set_id string, set_name string, utility string, utility_tax_id string, "
        "indicator_code string, year_text string, month_text string, value_text string, "
        "published_text string"
    ),
    "indicator_files": FILE_SCHEMA,
    "set_municipalities": (
        "set_id string, municipality_code string, crosswalk_name string, uf string"
    ),
    "population_sheets": (
        "file_path string, sheet_index int, sheet_name string, row_index int, cells array<string>"
    ),
    "regional_workbooks": FILE_SCHEMA,
    "station_files": FILE_SCHEMA,
    "station_feed": (
        "message_id bigint, station_code string, date_text string, hour_text string, "
        "rain_text string, gust_text string, wind_text string, humidity_text string, "
        "received_at timestamp_ntz"
    ),
    "feed_stations": (
        "station_code string, station_name string, uf string, region_code string, "
        "latitude_text string, longitude_text string, altitude_text string, founded_text string"
    ),
    "municipality_locations": (
        "municipality_code string, latitude_text string, longitude_text string"
    ),
}


def find_source(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a source, preferring the landed table, or None if it is missing."""
    paths = (f"{data_dir}/{name}{suffix}" for suffix in (".parquet", ".csv", ""))
    return next((path for path in paths if filesystem.exists(spark, path)), None)


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a required source, raising ``SourceError`` if it is missing."""
    path = find_source(spark, data_dir, name)
    if path is None:
        raise SourceError(
            f"{data_dir} has no {name}.parquet, {name}.csv or folder {name}."
        )
    return path


def is_landed(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``SourceError`` if the path does not exist."""
    if not filesystem.exists(spark, path):
        raise SourceError(f"The source {path} does not exist.")


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a source's landed table with its declared schema."""
    require_path(spark, path)
    return landed_reader(spark, name).parquet(path)


def landed_reader(spark: SparkSession, name: str) -> DataFrameReader:
    """Return a reader configured with the source's declared schema.

    When each row holds a whole file, Spark's default batch of 4096 rows can exhaust the heap. Batch
    size is not a read option, so it is lowered for the whole session unless the caller has set it.
    """
    if (
        SCHEMAS[name] == FILE_SCHEMA
        and spark.conf.get(_BATCH_ROWS_SETTING, None) is None
    ):
        spark.conf.set(_BATCH_ROWS_SETTING, SETTINGS[_BATCH_ROWS_SETTING])
    return spark.read.schema(SCHEMAS[name])


def require_source(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SourceError`` if a source is missing or its landed table lacks a declared column."""
    require_path(spark, path)
    if is_landed(path):
        expected = read_landed(spark, path, name)
        actual = spark.read.parquet(path)
        missing = [
            column for column in expected.columns if column not in actual.columns
        ]
        if missing:
            raise SourceError(
                f"{path} is no {name} table: it lacks the columns {missing}."
            )
