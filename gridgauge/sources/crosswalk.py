"""Read the crosswalk, a many-to-many mapping from sets to the municipalities they serve."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from gridgauge.functions.reuse import built_once
from gridgauge.functions.text import clean
from gridgauge.sources.delimited import LATIN_1, read_delimited
from gridgauge.sources.layout import is_landed, read_landed, require_path, source_path

log = logging.getLogger(__name__)

# Maps column names to source headers. The set key is spelled "Unid" here but "Und" in the
# indicator file.
HEADERS = {
    "set_id": "IdeConjUnidConsumidoras",
    "municipality_code": "CodMunicipio",
    "crosswalk_name": "NomMunicipio",
    "uf": "SigUF",
}


def load_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned crosswalk and log its fan-out. No rows are dropped."""
    crosswalk_df = crosswalk(spark, data_dir)
    log_fanout(crosswalk_df)
    return crosswalk_df


def crosswalk_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sets that map to multiple municipalities or states."""
    return fanout_profile(crosswalk(spark, data_dir))


def crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the crosswalk in a data directory."""
    return read_crosswalk(spark, source_path(spark, data_dir, "set_municipalities"))


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read and clean the crosswalk."""
    return read_crosswalk_rows(spark, path).select(*_cleaned_columns())


def read_crosswalk_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read raw crosswalk rows from a landed table or from Latin-1 CSV."""
    if is_landed(path):
        return read_landed(spark, path, "set_municipalities")
    require_path(spark, path)
    return read_delimited(spark, [path], HEADERS, LATIN_1)


def set_states(crosswalk_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``set_id``, ``state``) pairs."""
    return crosswalk_df.select("set_id", "state").dropna().distinct()


def fanout_profile(crosswalk_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the fan-out from sets to municipalities and states."""
    counts_per_set = (
        crosswalk_df.dropna(subset="set_id")
        .groupBy("set_id")
        .agg(
            count_distinct("municipality_code").alias("municipalities"),
            count_distinct("state").alias("states"),
        )
    )
    return counts_per_set.agg(
        count("*").alias("set_count"),
        count_if(col("municipalities") > 1).alias("multi_municipality_sets"),
        count_if(col("states") > 1).alias("multi_state_sets"),
        coalesce(F.max("municipalities"), lit(0)).alias("max_municipalities"),
    )


def log_fanout(crosswalk_df: DataFrame) -> None:
    """Log the total number of sets and the number that serve multiple municipalities."""
    profile = fanout_profile(crosswalk_df).first()
    log.info(
        "Crosswalk: %d sets, %d of them in several municipalities",
        profile.set_count,
        profile.multi_municipality_sets,
    )


@built_once
def _cleaned_columns() -> tuple[Column, ...]:
    return tuple(
        clean(col(name)).alias("state" if name == "uf" else name) for name in HEADERS
    )
