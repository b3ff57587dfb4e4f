"""Read the locations of municipal seats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridgauge.functions.numbers import parse_measure
from gridgauge.sources.layout import read_landed, source_path


def read_municipal_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each municipality's raw code and its coordinates, which may be null or out of range."""
    name = "municipality_locations"
    return read_landed(spark, source_path(spark, data_dir, name), name).select(
        "municipality_code",
        parse_measure(col("latitude_text")).alias("latitude"),
        parse_measure(col("longitude_text")).alias("longitude"),
    )
