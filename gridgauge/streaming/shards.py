"""Partition a job's tables by station and month so a batch processes only the affected shards.

A shard ID such as 3202501 encodes the station hash bucket (3), year (2025) and month (01).
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    month,
    months_between,
    pmod,
    sequence,
    transform,
    trunc,
    xxhash64,
    year,
)

from gridgauge.errors import SetupError
from gridgauge.functions.dates import epoch_hour_to_date
from gridgauge.storage import filesystem

STATION_BUCKETS = 8

_SHARDS_PER_BUCKET = 1_000_000
_OPEN_SHARD_OFFSET = _SHARDS_PER_BUCKET - 1


@dataclass(frozen=True)
class StationShards:
    """Computes shard IDs for rows with a ``station_code`` column."""

    buckets: int

    @classmethod
    def of_job(cls, spark: SparkSession, folder: str, buckets: int) -> "StationShards":
        """Create a job's sharding. The first run saves the bucket count; later runs must match."""
        stored_buckets = filesystem.read_text(spark, f"{folder}/_station_buckets")
        if not stored_buckets:
            filesystem.write_text(spark, f"{folder}/_station_buckets", str(buckets))
        elif int(stored_buckets) != buckets:
            raise SetupError(
                f"{folder} was started with {stored_buckets} station buckets."
            )
        return cls(buckets)

    def of(self, hour: Column) -> Column:
        """Return an hour's shard ID. A null (open-ended) hour maps to its bucket's last shard."""
        return self._of_day(epoch_hour_to_date(hour))

    def between(self, first_hour: Column, last_hour: Column) -> Column:
        """Return an array of the shard IDs covering an inclusive range of hours."""
        first_month, last_month = (
            trunc(epoch_hour_to_date(hour), "month") for hour in (first_hour, last_hour)
        )
        offsets = sequence(lit(0), months_between(last_month, first_month).cast("int"))
        return transform(
            offsets, lambda offset: self._of_day(add_months(first_month, offset))
        )

    def open_ended(self) -> list[int]:
        """Return each bucket's shard ID for null hours."""
        return [
            bucket * _SHARDS_PER_BUCKET + _OPEN_SHARD_OFFSET
            for bucket in range(self.buckets)
        ]

    def _of_day(self, day: Column) -> Column:
        bucket = pmod(xxhash64("station_code"), lit(self.buckets))
        return bucket * _SHARDS_PER_BUCKET + coalesce(
            year(day) * 100 + month(day), lit(_OPEN_SHARD_OFFSET)
        )


def get_shards_to_recompute(
    stored_shards: Iterable[str], affected_shards: Iterable[int]
) -> list[int]:
    """Return the stored shards at or after the earliest affected shard in the same bucket."""
    earliest_by_bucket = {
        shard // _SHARDS_PER_BUCKET: shard
        for shard in sorted(affected_shards, reverse=True)
    }
    return [
        n
        for n in map(int, stored_shards)
        if n >= earliest_by_bucket.get(n // _SHARDS_PER_BUCKET, n + 1)
    ]
