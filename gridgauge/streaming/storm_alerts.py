"""Alerts for heavy rain close in time to strong gusts, the weather most likely to cause outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.defaults import HEAVY_RAIN_MM
from gridgauge.sources.feed import feed_stations, observed_at, with_state
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob
from gridgauge.streaming.reading_log import ReadingLog, with_adjacent_days

STRONG_GUST_MS = 15.0
GUST_WINDOW_HOURS = 3


def stream_storm_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the station feed in ``data_dir`` into the storm alerts table."""
    job = StormAlertsJob(spark, feed_stations(spark, data_dir), output_dir)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class StormAlertsJob(StreamJob):
    """Recomputes the days a batch can affect, which also retracts alerts that no longer apply."""

    def __init__(
        self, spark: SparkSession, stations: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.register = stations
        self.readings = ReadingLog(spark, self.folder, ["rain_mm", "gust_ms"])
        self.alerts = self._table(
            "alerts",
            "station_code string, observed_at timestamp_ntz, state string, rain_mm double, "
            "gust_hours bigint, max_gust_ms double, day date",
            "day",
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Update the alerts table from a micro-batch of raw messages."""
        batch_days = self.readings.append(messages, batch_id)["days"]
        # The gust window can cross midnight, so pad both the days to recompute and their input.
        affected_days = with_adjacent_days(batch_days)
        alerts = storm_alerts(
            self.readings.in_force(with_adjacent_days(affected_days)), self.register
        )
        self.alerts.replace(
            alerts.filter(col("day").isin(*affected_days)), affected_days
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def storm_alerts(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return heavy-rain hours with a strong gust at the same station within the gust window."""
    is_heavy_rain = col("rain_mm") >= HEAVY_RAIN_MM
    is_strong_gust = col("gust_ms") >= STRONG_GUST_MS
    strong_gust = when(is_strong_gust, col("gust_ms"))
    station_window = Window.partitionBy("station_code").orderBy("hour")
    gust_window = station_window.rangeBetween(-GUST_WINDOW_HOURS, GUST_WINDOW_HOURS)
    alerts = (
        readings.filter(is_heavy_rain | is_strong_gust)
        .withColumn("gust_hours", count(strong_gust).over(gust_window))
        .withColumn("max_gust_ms", F.max(strong_gust).over(gust_window))
        .filter(is_heavy_rain & (col("gust_hours") > 0))
    )
    return with_state(alerts, stations).select(
        "station_code",
        observed_at(),
        "state",
        "rain_mm",
        "gust_hours",
        "max_gust_ms",
        "day",
    )
