"""Sessionize each live station's wet hours into rain episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    least,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.defaults import HEAVY_RAIN_MM
from gridgauge.functions.dates import epoch_hour_to_timestamp
from gridgauge.functions.statistics import count_at_least
from gridgauge.operators.joins import Lookup, left_join
from gridgauge.sources.feed import get_latest_readings, parse_valid_messages
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob
from gridgauge.streaming.shards import (
    STATION_BUCKETS,
    StationShards,
    get_shards_to_recompute,
)

# Wet hours at most this far apart belong to the same episode.
MAX_GAP_HOURS = 6


def stream_rain_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Stream the station feed in ``data_dir`` into the rain episodes table."""
    job = RainEpisodesJob(spark, output_dir, buckets)
    return job.catch_up(stream_source(spark, data_dir, "station_feed", job.folder))


class RainEpisodesJob(StreamJob):
    """Replaces the episodes a batch can affect by recomputing them from the reading log.

    This lets late messages merge episodes and corrections split them. Both tables are sharded
    (episodes by their last hour), and only shards covering the recomputed hours are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int = STATION_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.shards = StationShards.of_job(spark, self.folder, buckets)
        self.readings = self._log(
            "readings",
            "station_code string, hour bigint, received_at timestamp_ntz, message_id bigint, "
            "rain_mm double, shard bigint, batch bigint",
            "shard",
        )
        self.episodes = self._table(
            "episodes",
            "station_code string, first_hour bigint, last_hour bigint, wet_hours bigint, "
            "total_rain_mm double, peak_rain_mm double, heavy_rain_hours bigint, shard bigint",
            "shard",
        )

    def read(self) -> DataFrame:
        return self.episodes.read().select(
            "station_code",
            epoch_hour_to_timestamp(col("first_hour")).alias("started_at"),
            epoch_hour_to_timestamp(col("last_hour")).alias("ended_at"),
            "wet_hours",
            "total_rain_mm",
            "peak_rain_mm",
            "heavy_rain_hours",
        )

    def take(self, messages: DataFrame, batch_id: int) -> None:
        """Update the episodes table from a micro-batch of raw messages."""
        valid_messages = parse_valid_messages(messages, ["rain_mm"])
        sharded = valid_messages.withColumn("shard", self.shards.of(col("hour")))
        lookback_shards = collect_set(self.shards.of(col("hour") - MAX_GAP_HOURS))
        metrics = self.readings.append(sharded, batch_id, earliest=lookback_shards)
        if not metrics["partitions"]:
            return
        new_readings = self.readings.read(metrics["partitions"]).filter(
            col("batch") == batch_id
        )
        candidate_shards = get_shards_to_recompute(
            self.episodes.partitions(), metrics["earliest"]
        )
        ranges = Lookup.of(
            _ranges_to_recompute(new_readings, self.episodes.read(candidate_shards)),
            shards=collect_set(
                self.shards.between(col("redo_from"), col("redo_until"))
            ),
        )
        affected_shards = set().union(*ranges.metrics["shards"])

        def recompute_episodes(existing: DataFrame) -> DataFrame:
            def is_in_range(hour_col: str) -> Column:
                return (
                    col(hour_col)
                    .between(col("redo_from"), col("redo_until"))
                    .eqNullSafe(True)
                )

            unaffected = left_join(existing, ranges, ["station_code"]).filter(
                ~is_in_range("last_hour")
            )
            readings = left_join(
                self.readings.read(affected_shards), ranges, ["station_code"]
            )
            recomputed = rain_episodes(
                get_latest_readings(readings.filter(is_in_range("hour")), ["rain_mm"])
            )
            sharded_episodes = recomputed.withColumn(
                "shard", self.shards.of(col("last_hour"))
            )
            return unaffected.select(existing.columns).unionByName(sharded_episodes)

        self.episodes.revise(affected_shards, recompute_episodes)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def rain_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize wet hours into episodes. Expects one row per station and hour."""
    rain = col("rain_mm")
    # The extra minute keeps readings exactly MAX_GAP_HOURS apart in the same session.
    gap_duration = f"{MAX_GAP_HOURS} hours 1 minute"
    session_window = F.session_window(
        timestamp_seconds(col("hour") * 3600), gap_duration
    )
    sessions = readings.filter(rain > 0).groupBy("station_code", session_window)
    return sessions.agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        count("*").alias("wet_hours"),
        F.sum(rain).alias("total_rain_mm"),
        F.max(rain).alias("peak_rain_mm"),
        count_at_least(rain, HEAVY_RAIN_MM).alias("heavy_rain_hours"),
    ).drop("session_window")


def _ranges_to_recompute(readings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each station's hour range covering new readings and episodes within the max gap."""
    first_new = col("first_new")
    last_new = col("last_new")
    new_ranges = readings.groupBy("station_code").agg(
        F.min("hour").alias("first_new"), F.max("hour").alias("last_new")
    )
    gap = greatest(first_new - col("last_hour"), col("first_hour") - last_new)
    is_affected = gap <= MAX_GAP_HOURS
    return (
        new_ranges.join(episodes, "station_code", "left")
        .groupBy("station_code")
        .agg(
            F.min(least(first_new, when(is_affected, col("first_hour")))).alias(
                "redo_from"
            ),
            F.max(greatest(last_new, when(is_affected, col("last_hour")))).alias(
                "redo_until"
            ),
        )
    )
