"""Base class for streaming jobs.

Most jobs must apply corrections and redeliveries no matter how late they arrive. That rules out
watermarks, so Spark's state store could never evict state. These jobs instead keep their state
in partitioned tables, and each micro-batch reads and rewrites only the partitions it can affect.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridgauge.storage.tables import AppendOnlyTable, AtomicOverwriteTable
from gridgauge.storage.workspace import new_scratch_path


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one folder.

    A new instance using the same folder resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "stream")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given ``trigger`` options, or run batches back to back."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer. It must be idempotent, as Spark replays interrupted batches."""

    def _log(self, name: str, schema: str, partition_column: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", schema, partition_column
        )

    def _table(
        self, name: str, schema: str, partition_column: str
    ) -> AtomicOverwriteTable:
        return AtomicOverwriteTable(
            self.spark, f"{self.folder}/{name}", schema, partition_column
        )
