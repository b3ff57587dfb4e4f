"""Incrementally update monthly weather per state as station files land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.plans.weather import STATE_MONTH_KEYS, WEATHER_MEASURES
from gridgauge.plans.weather_refresh import WeatherStore
from gridgauge.sources.layout import is_landed, source_path
from gridgauge.sources.stations import filter_station_files
from gridgauge.streaming.inputs import stream_source, stream_station_folder
from gridgauge.streaming.job import StreamJob


def stream_state_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Stream the station files in ``data_dir`` into the state weather table."""
    job = StateWeatherJob(spark, output_dir, year)
    path = source_path(spark, data_dir, "station_files")
    if is_landed(path):
        return job.catch_up(stream_source(spark, data_dir, "station_files", job.folder))
    return job.catch_up(stream_station_folder(spark, path, year, job.folder))


class StateWeatherJob(StreamJob):
    """Streams station files into a ``WeatherStore``, which never double-counts a file."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        year: int = YEAR,
        heavy_rain_mm: float = HEAVY_RAIN_MM,
    ):
        super().__init__(spark, folder)
        self.year = year
        self.store = WeatherStore(spark, self.folder, heavy_rain_mm)

    def read(self) -> DataFrame:
        return self.store.table.read().select(*STATE_MONTH_KEYS, *WEATHER_MEASURES)

    def take(self, files: DataFrame, _batch_id: int) -> None:
        """Update the weather table from a micro-batch of station files."""
        self.store.add(files)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return filter_station_files(stream, [self.year]).writeStream.foreachBatch(
            self.take
        )
