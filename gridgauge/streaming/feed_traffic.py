"""Monitor live feed health with hourly traffic metrics per state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, trunc
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.functions.dates import (
    epoch_hour_to_date,
    to_epoch_hour,
    epoch_hour_to_timestamp,
)
from gridgauge.operators.joins import Lookup, left_join
from gridgauge.sources.feed import feed_stations, parse_messages
from gridgauge.streaming.feed_ingest import with_route
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob

_ROUTES = ("late", "invalid")


def stream_feed_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed in ``data_dir`` into a table of counts per state and receipt hour."""
    job = FeedTrafficJob(spark, feed_stations(spark, data_dir), output_dir)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class FeedTrafficJob(StreamJob):
    """Appends per-batch delivery counts, including duplicates, and sums them on read.

    The query is stateless and has no watermark, so messages are counted regardless of receipt time.
    """

    def __init__(
        self, spark: SparkSession, stations_df: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.states = Lookup.of(stations_df.select("station_code", "state"))
        self.counts = self._log(
            "counts",
            "state string, hour bigint, deliveries bigint, late bigint, invalid bigint, "
            "max_delay_seconds bigint, month_start date, batch bigint",
            "month_start",
        )

    def read(self) -> DataFrame:
        """Return totals per state and hour. Unregistered stations have a null state."""
        received_from = epoch_hour_to_timestamp(col("hour")).alias("received_from")
        return (
            self.counts.read()
            .groupBy("state", received_from)
            .agg(
                *(F.sum(name).alias(name) for name in ("deliveries", *_ROUTES)),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of raw messages and append the counts."""
        enriched_df = left_join(
            with_route(parse_messages(messages, [])), self.states, ["station_code"]
        )
        received_hour = to_epoch_hour(
            col("received_at").cast("date"), hour("received_at")
        )
        counts_df = enriched_df.groupBy("state", received_hour.alias("hour")).agg(
            count("*").alias("deliveries"),
            *(count_if(col("route") == name).alias(name) for name in _ROUTES),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        month_start = trunc(epoch_hour_to_date(col("hour")), "month")
        self.counts.append(counts_df.withColumn("month_start", month_start), batch_id)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)
