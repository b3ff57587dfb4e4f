"""Persist intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridgauge.errors import SetupError
from gridgauge.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and not filesystem.contains(spark, configured_dir, current_dir)
    ):
        checkpoint_dir = configured_dir or _local_temp_folder(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse or to truncate a long lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, collected by the next action on the returned DataFrame.

    Make this the last step before the action: Spark drops metrics upstream of a shuffle
    if the shuffle turns out to be empty.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def _local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise SetupError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="gridgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
