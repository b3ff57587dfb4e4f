"""Streaming readers for the input sources.

Spark never splits a file across micro-batches, and one delivery may contain years of data. Each
run therefore stages new files as smaller chunks in the job's ``arrivals`` folder, which the job
then streams in micro-batches of bounded size. Checkpoints track the files processed by each step.
As with any file stream, files must be immutable once they have landed.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gridgauge.sources.files import as_file_rows, glob_alternation
from gridgauge.sources.indicators import read_indicator_csv
from gridgauge.sources.layout import SCHEMAS, is_landed, landed_reader, source_path
from gridgauge.sources.stations import (
    EXTENSIONS,
    prefix_year_folder,
    resolve_year_folder,
)
from gridgauge.storage import filesystem

MAX_BATCH_BYTES = 16 * 1024**3
# Also cap each batch at this fraction of the total input to limit the work lost on interruption.
MAX_BATCH_SHARE = 0.4

_FILES_PER_CHUNKING_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_source(
    spark: SparkSession, data_dir: str, name: str, job_folder: str, dated: bool = True
) -> DataFrame:
    """Stream all rows currently available in a landed source or raw indicator CSV.

    ``dated`` is passed to ``read_indicator_csv``.
    """
    path = source_path(spark, data_dir, name)

    def read_files(paths: list[str]) -> DataFrame:
        if name == "indicator_rows" and not is_landed(path):
            return read_indicator_csv(spark, paths, dated)
        return landed_reader(spark, name).parquet(*paths)

    # Using a glob lets the path refer to either a single file or a folder.
    parent, basename = path.rsplit("/", 1)
    return _stream_staged_rows(
        _stream_new_files(spark, f"{parent}/{glob_alternation([basename])}"),
        read_files,
        name,
        job_folder,
    )


def stream_station_folder(
    spark: SparkSession, path: str, year: int, job_folder: str
) -> DataFrame:
    """Stream all raw station files currently in the given year's folder."""

    def read_files(paths: list[str]) -> DataFrame:
        return prefix_year_folder(
            as_file_rows(spark.read.load(paths, "binaryFile")), year
        )

    files = _stream_new_files(
        spark,
        resolve_year_folder(spark, path, year),
        f"*.{glob_alternation(EXTENSIONS)}",
    )
    return _stream_staged_rows(files, read_files, "station_files", job_folder)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream small Parquet files without staging them, for long-running jobs."""
    reader = _file_stream_reader(spark, maxFilesPerTrigger=files_per_batch)
    return reader.schema(SCHEMAS[name]).parquet(folder)


def _stream_new_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    reader = _file_stream_reader(
        spark, maxFilesPerTrigger=_FILES_PER_CHUNKING_BATCH, pathGlobFilter=pattern
    )
    return reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA).select("path")


def _stream_staged_rows(
    new_files: DataFrame,
    read_files: Callable[[list[str]], DataFrame],
    name: str,
    job_folder: str,
) -> DataFrame:
    spark = new_files.sparkSession
    staging_dir = f"{job_folder}/arrivals"
    schema = StructType.fromDDL(SCHEMAS[name])
    filesystem.make_folder(spark, staging_dir)

    def stage_batch(files: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: the file source repeats files whose names contain brackets.
        paths = sorted({filesystem.escape_glob(row.path) for row in files.collect()})
        if paths:
            df = read_files(paths).to(schema)
            records_per_file = (
                df.count() * MAX_BATCH_SHARE / spark.sparkContext.defaultParallelism
            )
            writer = df.write.option("maxRecordsPerFile", math.ceil(records_per_file))
            writer.mode("overwrite").parquet(f"{staging_dir}/{batch_id}")

    staging_writer = new_files.writeStream.foreachBatch(stage_batch).trigger(
        availableNow=True
    )
    staging_writer.start(checkpointLocation=f"{job_folder}/intake").awaitTermination()

    _, total_bytes = filesystem.get_content_summary(spark, staging_dir)
    batch_bytes = min(MAX_BATCH_BYTES, int(total_bytes * MAX_BATCH_SHARE) + 1)
    reader = _file_stream_reader(
        spark, maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(staging_dir)


def _file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Raise ``maxFileAge``, as the default may skip new files a week older than the newest."""
    return spark.readStream.options(maxFileAge="36500d", **options)
