"""Aggregate daily rain and gusts per state from the live feed, allowing data up to a day late."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.defaults import HEAVY_RAIN_MM
from gridgauge.functions.statistics import count_at_least, sum_or_zero
from gridgauge.sources.feed import feed_stations, with_state
from gridgauge.streaming.feed_ingest import LATE_AFTER_SECONDS, delay_seconds
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob
from gridgauge.streaming.reading_log import ReadingLog

log = logging.getLogger(__name__)


def stream_daily_state_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed in ``data_dir`` into a table of weather aggregates per state and day."""
    job = DailyWeatherJob(spark, feed_stations(spark, data_dir), output_dir)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class DailyWeatherJob(StreamJob):
    """Recomputes the daily partitions affected by each micro-batch.

    Lateness is based on each message's own receipt time, so results do not depend on batching.
    """

    def __init__(
        self, spark: SparkSession, stations_df: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.register = stations_df
        self.readings = ReadingLog(spark, self.folder, ["rain_mm", "gust_ms"])
        self.state_days = self._table(
            "state_days",
            "state string, station_count bigint, mean_rain_mm double, max_gust_ms double, "
            "heavy_rain_hours bigint, day date",
            "day",
        )

    def read(self) -> DataFrame:
        return self.state_days.read().select(
            "state",
            "day",
            "station_count",
            "mean_rain_mm",
            "max_gust_ms",
            "heavy_rain_hours",
        )

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Update the daily table from a micro-batch of raw messages."""
        is_on_time = delay_seconds() <= LATE_AFTER_SECONDS
        batch_metrics = self.readings.append(
            messages,
            batch_id,
            late=count_if(~is_on_time),
            changed_days=collect_set(when(is_on_time, col("day"))),
        )
        log.info(
            "Batch %d: %d messages ignored as late", batch_id, batch_metrics["late"]
        )
        readings_df = self.readings.in_force(
            batch_metrics["changed_days"], counts=is_on_time
        )
        self.state_days.replace(state_days(readings_df, self.register))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def state_days(readings_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Aggregate hourly readings by station and day, then by state and day."""
    station_daily_df = readings_df.groupBy("station_code", "day").agg(
        sum_or_zero("rain_mm").alias("rain_mm"),
        F.max("gust_ms").alias("gust_ms"),
        count_at_least(col("rain_mm"), HEAVY_RAIN_MM).alias("heavy_hours"),
    )
    return (
        with_state(station_daily_df, stations_df)
        .dropna(subset="state")
        .groupBy("state", "day")
        .agg(
            count("*").alias("station_count"),
            avg("rain_mm").alias("mean_rain_mm"),
            F.max("gust_ms").alias("max_gust_ms"),
            F.sum("heavy_hours").alias("heavy_rain_hours"),
        )
    )
