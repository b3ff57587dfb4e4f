"""File utilities built on the Hadoop FileSystem API, to support any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_marker(spark: SparkSession, directory: str, stage: str = "COMPLETE") -> None:
    """Write a marker file for a processing stage. Overwriting the directory removes the marker."""
    write_text(spark, f"{directory}/_{stage}", "")


def has_marker(spark: SparkSession, directory: str, stage: str = "COMPLETE") -> bool:
    """Return whether the directory has the stage marker written by ``write_marker``."""
    return exists(spark, f"{directory}/_{stage}")


def list_marked_folders(
    spark: SparkSession, pattern: str, stage: str = "COMPLETE"
) -> list[str]:
    """List the directories that match a glob pattern and contain the stage marker."""
    return [
        marker.rsplit("/", 1)[0] for marker in glob_paths(spark, f"{pattern}/_{stage}")
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by Spark's file sources."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def listed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file in a scan. The file list stays in the JVM."""
    spark = scan_df.sparkSession
    file_uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(file_uris, string_encoder).toDF(), spark
    )
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    return uris_df.select(
        regexp_replace(decoded_uri, r"^(\w+):///", "$1:/").alias("path")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI for use on any node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning ``''`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
