"""Read directories as one row per file. File content is read only if a job selects it."""

import logging
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, substr, substring_index

from gridgauge.errors import SourceError
from gridgauge.sources.layout import is_landed, read_landed, require_path
from gridgauge.storage import filesystem
from gridgauge.storage.tables import overwrite_table
from gridgauge.storage.workspace import materialize, new_scratch_path, observe

log = logging.getLogger(__name__)

_FILES_PER_WARNING = 1000


def read_files(spark: SparkSession, path: str, extensions: Sequence[str]) -> DataFrame:
    """Read a landed file table, or a raw directory, which must contain a matching file."""
    if is_landed(path):
        return read_landed_files(spark, path)
    require_path(spark, path)
    pattern = f"*.{glob_alternation(extensions)}"
    files = scan_files(spark, path, pattern)
    if files.select("file_path").isEmpty():
        raise SourceError(f"No {pattern} file was found in {path}.")
    return files


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed file table. File tables share one schema across all sources."""
    return with_sizes(read_landed(spark, path, "station_files"))


def read_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed file table, or scan a raw directory recursively, returning relative paths."""
    if is_landed(path):
        return read_landed_files(spark, path)
    require_path(spark, path)
    relative_path = substr("path", lit(len(filesystem.qualify_path(spark, path)) + 2))
    return scan_files(spark, path, "*", relative_path, recursive=True)


def scan_files(
    spark: SparkSession,
    dir_glob: str,
    pattern: str,
    file_path: Column | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read the files matching ``pattern`` under ``dir_glob``, a directory path or glob."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=recursive)
    scan = reader.format("binaryFile").load(filesystem.glob_paths(spark, dir_glob))
    # Spark lists zero-byte files but returns no rows for them, so add them back.
    empty_files = materialize(
        filesystem.listed_files(scan).join(scan.select("path"), "path", "anti")
    )
    empty_files = empty_files.withColumns(
        {"length": lit(0).cast("long"), "content": lit(b"")}
    )
    return as_file_rows(
        scan.unionByName(empty_files, allowMissingColumns=True), file_path
    )


def glob_alternation(options: Sequence) -> str:
    """Build a glob pattern that matches any of the options."""
    return "{" + ",".join(map(str, options)) + "}"


def path_suffix(num_segments: int) -> Column:
    """Return the trailing segments of a ``binaryFile`` row's ``path``."""
    return substring_index("path", "/", -num_segments)


def as_file_rows(scan: DataFrame, file_path: Column | None = None) -> DataFrame:
    """Map ``binaryFile`` rows to the ``read_files`` schema. The path defaults to the file name."""
    return scan.select(
        (path_suffix(1) if file_path is None else file_path).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
        col("length").alias("size_bytes"),
    )


def with_sizes(files: DataFrame) -> DataFrame:
    """Add a ``size_bytes`` column to a landed file table."""
    return files.withColumn("size_bytes", length("file_bytes").cast("long"))


def report_skipped_files(
    file_statuses: DataFrame, file_type: str, output_dir: str | None = None
) -> int:
    """Write and log the ``file_path`` and ``reason`` of each skipped file, and return the count.

    A null reason means the file was read. The table overwrites any existing one in ``output_dir``.
    By default it goes to a scratch path that lasts as long as the session's intermediate results.
    """
    skipped = file_statuses.select("file_path", "reason").dropna(subset="reason")
    observed, observation = observe(skipped, files=F.count("*"))
    output_dir = output_dir or new_scratch_path(
        file_statuses.sparkSession, "skipped-files"
    )
    stored = overwrite_table(observed, output_dir)
    count = observation.get["files"]
    rows = stored.toLocalIterator() if count else iter(())
    while details := "".join(
        f"\n  {path}: {reason}" for path, reason in islice(rows, _FILES_PER_WARNING)
    ):
        log.warning(
            "Skipped %d %s, listed with reasons in %s%s",
            count,
            file_type,
            output_dir,
            details,
        )
    return count
