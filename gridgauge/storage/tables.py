"""Plain partitioned Parquet tables that jobs update incrementally by partition."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgauge.storage import filesystem
from gridgauge.storage.workspace import observe

_SLOT_COLUMN = "slot"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small or empty local relation, visible to the optimizer and free of Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class _Table(ABC):
    """A Parquet table partitioned by a single numeric or date column.

    Rows are shuffled by the partition column before writing. Jobs whose data is already
    partitioned that way can disable ``rebalance``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    rebalance: bool = True

    def partitions(self) -> set[str]:
        """Return the stored partition values as they appear in directory names."""
        return set(self._folders())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        partition_dirs = self._folders()
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(map(str, partitions))
        )
        if not selected:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(partition_dirs[name] for name in sorted(selected))
        ).drop(_SLOT_COLUMN)

    @abstractmethod
    def _folders(self) -> dict[str, str]:
        """Map each partition value to its data directory."""

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def _overwrite(
        self, rows: DataFrame, subpartition_cols: Sequence[str], **metrics: Column
    ) -> dict:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        balanced_df = (
            rows.hint("rebalance", self.partition_column) if self.rebalance else rows
        )
        observed_df, observation = observe(
            balanced_df, partitions=collect_set(self.partition_column), **metrics
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition_column, *subpartition_cols).parquet(self.path)
        return observation.get


class AppendOnlyTable(_Table):
    """An append-only table with idempotent batch writes."""

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        split_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict:
        """Write a batch to its own subpartitions, overwriting any earlier attempt at that batch.

        Returns the requested metrics, plus the partition values written under ``partitions``.
        """
        batch_df = rows.withColumn("batch", lit(batch_id))
        return self._overwrite(batch_df, [*split_by, "batch"], **metrics)

    def _folders(self) -> dict[str, str]:
        partition_dirs = filesystem.glob_paths(self.spark, self._folder("*"))
        return {path.rsplit("=", 1)[1]: path for path in partition_dirs}


class AtomicOverwriteTable(_Table):
    """A table that supports atomic overwrites of multiple partitions.

    Each partition has two slots, and a manifest records which is active. New rows are written once,
    to the inactive slots, and committed by the next manifest. Manifests also alternate between two
    files, so a failure at any point leaves the previous state intact.
    """

    def replace(self, rows: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        version, active_slots = self._manifest()
        slot_zero_partitions = [
            name for name, slot in active_slots.items() if slot == 0
        ]
        inactive_slot = (
            col(self.partition_column)
            .cast("string")
            .isin(slot_zero_partitions)
            .cast("int")
        )
        written_partitions = self._overwrite(
            rows.withColumn(_SLOT_COLUMN, inactive_slot), [_SLOT_COLUMN]
        )["partitions"]
        retained_slots = {
            name: active_slots[name]
            for name in active_slots.keys() - set(map(str, partitions))
        }
        updated_slots = {
            name: 1 - active_slots.get(name, 1) for name in map(str, written_partitions)
        }
        manifest = json.dumps(
            {"version": version + 1, "slots": retained_slots | updated_slots},
            sort_keys=True,
        )
        filesystem.write_text(self.spark, self._manifest_file(version + 1), manifest)

    def revise(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows."""
        self.replace(transform(self.read(partitions)), partitions)

    def _folders(self) -> dict[str, str]:
        _, active_slots = self._manifest()
        return {
            name: f"{self._folder(name)}/{_SLOT_COLUMN}={slot}"
            for name, slot in active_slots.items()
        }

    def _manifest(self) -> tuple[int, dict[str, int]]:
        """Return the latest fully written manifest's version and active slot per partition."""
        slots_by_version = {0: {}}
        for file_index in (0, 1):
            with suppress(json.JSONDecodeError):
                manifest = json.loads(
                    filesystem.read_text(self.spark, self._manifest_file(file_index))
                )
                slots_by_version[manifest["version"]] = manifest["slots"]
        return max(slots_by_version), slots_by_version[max(slots_by_version)]

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/_manifest-{version % 2}.json"
