"""Append to the outage table as indicator reports are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.plans.outage_table import (
    OUTAGE_SCHEMA,
    OutageLookups,
    SourcePaths,
    rebalance_for_write,
)
from gridgauge.sources.indicators import select_indicators
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob


def stream_outage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Stream the indicator rows in ``data_dir`` into the outage table."""
    sources = SourcePaths.in_folder(spark, data_dir)
    skipped_dir = output_dir and f"{output_dir}/skipped_files"
    lookups = OutageLookups.for_year(spark, sources, year, HEAVY_RAIN_MM, skipped_dir)
    job = OutageTableJob(spark, lookups, output_dir, year)
    return job.catch_up(
        stream_source(spark, data_dir, "indicator_rows", job.folder, dated=False)
    )


class OutageTableJob(StreamJob):
    """Joins raw indicator rows to static lookups. The file sink commits each batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        lookups: OutageLookups,
        folder: str | None = None,
        year: int = YEAR,
    ):
        super().__init__(spark, folder)
        self.lookups = lookups
        self.year = year
        self.path = f"{self.folder}/outages"

    def read(self) -> DataFrame:
        return self.spark.read.schema(OUTAGE_SCHEMA).parquet(self.path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        outages = self.lookups.attach(
            rebalance_for_write(select_indicators(stream, self.year))
        )
        return outages.writeStream.format("parquet").option("path", self.path)
