"""Read the live feed's hourly station messages and its station registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridgauge.functions.dates import (
    to_epoch_hour,
    parse_date,
    parse_hour_of_day,
    epoch_hour_to_timestamp,
)
from gridgauge.functions.numbers import parse_measure
from gridgauge.functions.reuse import built_once
from gridgauge.functions.text import clean
from gridgauge.operators.ordering import greatest_row
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.sources.layout import read_landed, source_path

# Maps each measure to its source field in the message.
MEASURES = {
    "rain_mm": "rain_text",
    "gust_ms": "gust_text",
    "wind_ms": "wind_text",
    "humidity_pct": "humidity_text",
}


def clean_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed reading per station and hour, with the station's state."""
    readings = with_state(
        feed_readings(spark, data_dir), feed_stations(spark, data_dir)
    )
    return readings.select(
        "station_code", observed_at(), "state", "message_id", *MEASURES
    )


def station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed messages from a data directory."""
    return read_landed(
        spark, source_path(spark, data_dir, "station_feed"), "station_feed"
    )


def feed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each live station's state and coordinates from the station registry."""
    stations = read_landed(
        spark, source_path(spark, data_dir, "feed_stations"), "feed_stations"
    )
    return stations.select(*_register_columns())


def feed_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return the latest reading per station and hour for the given measures."""
    return get_latest_readings(
        parse_valid_messages(station_feed(spark, data_dir), measures), measures
    )


def parse_messages(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse raw messages without dropping any. ``hour`` is the epoch hour of the observation."""
    parsed = _parsed_fields()
    return with_columns_no_pushdown(messages, hour=parsed["hour"]).select(
        "message_id",
        "station_code",
        "hour",
        "received_at",
        *(parsed[name].alias(name) for name in measures),
    )


def parse_valid_messages(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse messages, drop those missing a station or hour, and set negative sentinels to null."""
    valid_df = parse_messages(messages, measures).dropna(
        subset=["station_code", "hour"]
    )
    return nullify_sentinels(valid_df, measures)


def nullify_sentinels(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace negative measures with null, since sensors report a failure as ``-9999``."""
    return readings.withColumns(
        {name: when(col(name) >= 0, col(name)) for name in measures}
    )


def get_latest_readings(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate to the last message received per station and hour; the highest ID breaks ties."""
    order_by = ["received_at", "message_id", *measures]
    return greatest_row(messages, ["station_code", "hour"], order_by)


def with_state(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's state, or null if the station is not in the registry."""
    return rows.join(stations.select("station_code", "state"), "station_code", "left")


def observed_at() -> Column:
    """Convert the ``hour`` column to the ``observed_at`` output timestamp."""
    return epoch_hour_to_timestamp(col("hour")).alias("observed_at")


@built_once
def _parsed_fields() -> dict[str, Column]:
    hour = to_epoch_hour(
        parse_date(col("date_text")), parse_hour_of_day(col("hour_text"))
    )
    return {"hour": hour} | {
        name: parse_measure(col(field)) for name, field in MEASURES.items()
    }


@built_once
def _register_columns() -> tuple[Column, ...]:
    return (
        col("station_code"),
        clean(col("uf")).alias("state"),
        parse_measure(col("latitude_text")).alias("latitude"),
        parse_measure(col("longitude_text")).alias("longitude"),
    )
