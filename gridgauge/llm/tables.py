"""Helpers for reading the corpus and materializing intermediate tables on shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gridgauge.storage import filesystem
from gridgauge.storage.workspace import new_scratch_path, shared_root

Materializer = Callable[[DataFrame], DataFrame]

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it may have fewer row groups than there are cores."""
    df = read_table(spark, data_dir, name)
    n_files, total_bytes = filesystem.get_content_summary(
        spark, f"{data_dir}/{name}.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if max(n_files, total_bytes // _ROW_GROUP_BYTES) < parallelism
        else df
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows as Parquet, by default under ``spark.checkpoint.dir``, and read them back.

    This cuts the lineage, survives lost executors, and tells the planner the table's size.
    Nothing can read the write's shuffle files again, so Spark is asked to free them at once.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with filesystem.temporary_folder(spark, shared_root(spark)) as folder:
        yield lambda rows: store(rows, f"{folder}/{uuid.uuid4().hex}")
