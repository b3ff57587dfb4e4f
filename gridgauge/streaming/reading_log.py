"""Log of live readings, for jobs that need to reprocess them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridgauge.functions.dates import epoch_hour_to_date
from gridgauge.sources.feed import get_latest_readings, parse_valid_messages
from gridgauge.storage.tables import AppendOnlyTable


class ReadingLog:
    """Parsed, valid messages partitioned by observation date.

    The log is append-only, so all derived tables can be rebuilt from it.
    """

    def __init__(self, spark: SparkSession, folder: str, measures: Collection[str]):
        self.measures = list(measures)
        schema = ", ".join(
            [
                "station_code string, hour bigint, received_at timestamp_ntz, message_id bigint",
                *(f"{name} double" for name in measures),
                "day date, batch bigint",
            ]
        )
        self.table = AppendOnlyTable(spark, f"{folder}/readings", schema, "day")

    def append(self, messages: DataFrame, batch_id: int, **metrics: Column) -> dict:
        """Parse and append a batch of raw messages. Return its ``days`` and any ``metrics``."""
        valid_messages = parse_valid_messages(messages, self.measures).withColumn(
            "day", _observed_day()
        )
        batch_metrics = self.table.append(valid_messages, batch_id, **metrics)
        return {"days": batch_metrics.pop("partitions"), **batch_metrics}

    def in_force(
        self, days: Collection[date], counts: Column | bool = True
    ) -> DataFrame:
        """Return the latest message per station and hour on ``days``, with a ``day`` column.

        Only messages matching the ``counts`` predicate are considered.
        """
        messages = self.table.read(days).filter(lit(counts))
        return get_latest_readings(messages, self.measures).withColumn(
            "day", _observed_day()
        )


def with_adjacent_days(days: Collection[date]) -> set[date]:
    """Return the given days plus the day before and after each."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def _observed_day() -> Column:
    return epoch_hour_to_date(col("hour"))
