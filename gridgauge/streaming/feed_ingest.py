"""Ingest each live feed message exactly once, classified as timely, late or invalid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.functions.dates import epoch_hour_to_timestamp
from gridgauge.sources.feed import observed_at, parse_messages
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob

LATE_AFTER_SECONDS = 24 * 60 * 60

_SCHEMA = (
    "message_id bigint, station_code string, observed_at timestamp_ntz, delay_seconds bigint, "
    "rain_mm double, gust_ms double, received_on date, route string, batch bigint"
)
_MEASURES = ("rain_mm", "gust_ms")
_RESULT_COLUMNS = (
    "message_id",
    "station_code",
    "observed_at",
    "delay_seconds",
    "route",
    *_MEASURES,
)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed in ``data_dir`` into a table of deduplicated messages."""
    job = FeedIngestJob(spark, output_dir)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class FeedIngestJob(StreamJob):
    """Stores messages partitioned by receipt date and then by route.

    A redelivered message is identical to the original, so deduplication only needs to check the
    partition for its receipt date, no matter how late it is redelivered.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.messages = self._log("messages", _SCHEMA, "received_on")

    def read(self) -> DataFrame:
        return self.messages.read().select(*_RESULT_COLUMNS)

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch of raw messages and append those not in an earlier batch."""
        received_on = col("received_at").cast("date")
        received_dates = messages.agg(collect_set(received_on)).first()[0]
        existing_ids_df = (
            self.messages.read(received_dates)
            .filter(col("batch") < batch_id)
            .select("message_id")
        )
        # Duplicates are dropped map-side first, so a heavily repeated message cannot skew the join.
        new_messages_df = (
            parse_messages(messages, _MEASURES)
            .dropDuplicates(["message_id"])
            .join(existing_ids_df, "message_id", "anti")
            .transform(with_route)
            .withColumns({"observed_at": observed_at(), "received_on": received_on})
        )
        self.messages.append(
            new_messages_df.select(*_RESULT_COLUMNS, "received_on"),
            batch_id,
            split_by=["route"],
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def with_route(messages: DataFrame) -> DataFrame:
    """Add ``delay_seconds`` (rounded down) and ``route`` columns to parsed messages."""
    route = (
        when(isnull("station_code") | isnull("hour"), "invalid")
        .when(col("delay_seconds") > LATE_AFTER_SECONDS, "late")
        .otherwise("timely")
    )
    with_delay_df = messages.withColumn(
        "delay_seconds", floor(delay_seconds()).cast("long")
    )
    return with_delay_df.withColumn("route", route)


def delay_seconds() -> Column:
    """Return the exact delay in seconds from a parsed message's observation hour to its receipt."""
    return (col("received_at") - epoch_hour_to_timestamp(col("hour"))).cast(
        "decimal(18, 6)"
    )
