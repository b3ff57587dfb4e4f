"""Detect silences: gaps in a live station's reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.functions.dates import epoch_hour_to_timestamp
from gridgauge.operators.runs import group_by_sessions
from gridgauge.sources.feed import parse_valid_messages
from gridgauge.storage.workspace import materialize_with_metrics
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob
from gridgauge.streaming.shards import (
    STATION_BUCKETS,
    StationShards,
    get_shards_to_recompute,
)

MIN_SILENT_HOURS = 6


def stream_station_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Stream the station feed in ``data_dir`` into the silences table."""
    job = SilencesJob(spark, output_dir, buckets)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class SilencesJob(StreamJob):
    """Stores each silence with the preceding activity span, sharded by when reporting resumed.

    A new message can only start a span, extend one or merge two, so the table is the only state
    needed. A batch rewrites only its stations' buckets, each from its earliest new hour onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int = STATION_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.shards = StationShards.of_job(spark, self.folder, buckets)
        self.silences = self._table(
            "silences",
            "station_code string, first_heard bigint, last_heard bigint, resumed bigint, "
            "shard bigint",
            "shard",
        )

    def read(self) -> DataFrame:
        """Read the silences. Ongoing ones extend to the latest hour reported by any station."""
        latest_hour = (
            self.silences.read(self.shards.open_ended())
            .agg(F.max("last_heard"))
            .first()[0]
        )
        last_heard = col("last_heard")
        resumed = col("resumed")
        silences = self.silences.read().select(
            "station_code",
            epoch_hour_to_timestamp(last_heard + 1).alias("silent_from"),
            (coalesce(resumed - 1, lit(latest_hour)) - last_heard).alias(
                "silent_hours"
            ),
            epoch_hour_to_timestamp(resumed).alias("resumed_at"),
        )
        return silences.filter(col("silent_hours") >= MIN_SILENT_HOURS)

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Update the silences table from a micro-batch of raw messages."""
        # A block is too short to contain a silence, so each one pre-aggregates to a single span.
        block = floor(col("hour") / (MIN_SILENT_HOURS + 1)).alias("block")
        new_spans, metrics = materialize_with_metrics(
            parse_valid_messages(messages, [])
            .groupBy("station_code", block)
            .agg(F.min("hour").alias("first_heard"), F.max("hour").alias("last_heard"))
            .drop("block"),
            shards=collect_set(self.shards.of(col("first_heard"))),
        )

        def merge_new_spans(existing: DataFrame) -> DataFrame:
            merged = _merge_spans(
                new_spans.unionByName(existing.select(new_spans.columns))
            )
            return merged.withColumn("shard", self.shards.of(col("resumed")))

        if metrics["shards"]:
            affected_shards = get_shards_to_recompute(
                self.silences.partitions(), metrics["shards"]
            )
            self.silences.revise(affected_shards, merge_new_spans)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = group_by_sessions(
        spans, ["station_code"], "first_heard", MIN_SILENT_HOURS, end="last_heard"
    ).agg(
        F.min("first_heard").alias("first_heard"),
        F.max("last_heard").alias("last_heard"),
    )
    resumed = lead("first_heard").over(
        Window.partitionBy("station_code").orderBy("run")
    )
    return merged.withColumn("resumed", resumed).drop("run")
