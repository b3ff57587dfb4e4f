"""Land raw sources as Parquet, which is much cheaper for downstream jobs to list, split and prune."""

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gridgauge.sources import (
    crosswalk,
    deliveries,
    indicators,
    population,
    stations,
    workbooks,
)
from gridgauge.sources.files import read_files
from gridgauge.sources.layout import SCHEMAS, find_source, is_landed

log = logging.getLogger(__name__)

_RAW_READERS = {
    "indicator_rows": partial(indicators.read_indicators, dated=False),
    "set_municipalities": crosswalk.read_crosswalk_rows,
    "population_sheets": population.read_population_sheets,
    "station_files": stations.read_station_archive,
    "indicator_files": partial(read_files, extensions=deliveries.EXTENSIONS),
    "regional_workbooks": partial(read_files, extensions=list(workbooks.READERS)),
}


def land_sources(spark: SparkSession, raw_dir: str, landed_dir: str) -> None:
    """Write each raw source in ``raw_dir``, uncleaned, to a new Parquet table in ``landed_dir``."""
    for name, reader in _RAW_READERS.items():
        path = find_source(spark, raw_dir, name)
        if path and not is_landed(path):
            rows = reader(spark, path).to(StructType.fromDDL(SCHEMAS[name]))
            rows.write.parquet(f"{landed_dir}/{name}.parquet")
            log.info("Landed %s", path)
