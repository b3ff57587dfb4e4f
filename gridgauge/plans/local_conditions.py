"""Municipality-level weather, outage hotspots, and peer comparison of sets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnull,
    length,
    lit,
    max_by,
    median,
    min_by,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.functions.geography import has_valid_coordinates
from gridgauge.functions.statistics import ratio_if_positive
from gridgauge.operators.components import connected_components
from gridgauge.operators.joins import splittable_join
from gridgauge.operators.nearest import (
    find_nearest_neighbours,
    find_sites_within_radius,
    with_nearest,
)
from gridgauge.operators.spaces import GLOBE, euclidean_space
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.continuity import annual_set_continuity
from gridgauge.plans.municipalities import municipality_outages
from gridgauge.plans.outage_parts import OutageParts
from gridgauge.plans.weather import station_month_weather
from gridgauge.sources.locations import read_municipal_seats
from gridgauge.sources.stations import (
    STATION_COLUMNS,
    inspect_files,
    require_readable,
    read_year_files,
)
from gridgauge.storage.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

NUM_NEAREST_STATIONS = 3
NUM_PEERS = 10
NEIGHBOUR_RADIUS_KM = 50.0
HOTSPOT_Z_SCORE = 1.96

# Standard deviations below this threshold are treated as zero.
_MIN_STDDEV = 1e-6


def municipal_weather(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Estimate monthly municipal weather from the three nearest stations with data that month.

    A station's location comes from its first file with valid coordinates. Station-months with
    negative total rainfall, caused by sentinel values, are excluded.
    """
    station_keys = list(STATION_COLUMNS)
    month_keys = ["year", "month"]
    files = read_year_files(spark, data_dir, year)
    seats = read_municipal_seats(spark, data_dir)
    headers = inspect_files(files).select(
        "file_path", "reason", *station_keys, *GLOBE.coordinates
    )
    headers, monthly_totals, unlocated_seat_count = run_concurrently(
        spark,
        lambda: materialize(headers),
        lambda: materialize(
            station_month_weather(spark, data_dir, year, heavy_rain_mm)
        ),
        seats.filter(~has_valid_coordinates()).count,
    )
    require_readable(files, headers, year)

    first_location = F.min(struct("file_path", *GLOBE.coordinates)).alias("first")
    locations = (
        headers.filter(isnull("reason") & has_valid_coordinates())
        .groupBy(station_keys)
        .agg(first_location)
    )
    unlocated_station_count = (
        monthly_totals.select(station_keys)
        .distinct()
        .join(locations, station_keys, "anti")
        .count()
    )
    log.info(
        "Without coordinates: %d municipalities, %d stations",
        unlocated_seat_count,
        unlocated_station_count,
    )

    measure_cols = ("total_rain_mm", "max_gust_ms", "heavy_rain_hours")
    valid_station_months, metrics = materialize_with_metrics(
        monthly_totals.filter(col("total_rain_mm") >= 0)
        .join(locations, station_keys)
        .select(
            *month_keys,
            "first.*",
            struct("station_code", "state", "station", *measure_cols).alias("target"),
        ),
        months=collect_set("month"),
    )
    seat_months = seats.filter(has_valid_coordinates()).select(
        "*",
        lit(year).cast("long").alias("year"),
        explode(lit(metrics["months"]).cast("array<long>")).alias("month"),
    )
    nearest_stations = with_nearest(
        seat_months,
        valid_station_months,
        NUM_NEAREST_STATIONS,
        GLOBE,
        within=month_keys,
    )
    distance_rank = col("place")
    return (
        nearest_stations.select(
            "municipality_code",
            *month_keys,
            posexplode("nearest").alias("place", "near"),
        )
        .groupBy("municipality_code", *month_keys)
        .agg(
            avg("near.target.total_rain_mm").alias("mean_rain_mm"),
            F.max("near.target.max_gust_ms").alias("max_gust_ms"),
            F.sum("near.target.heavy_rain_hours").alias("heavy_rain_hours"),
            count("*").alias("station_count"),
            min_by("near.target.station_code", distance_rank).alias(
                "nearest_station_code"
            ),
            min_by("near.distance", distance_rank).alias("nearest_km"),
            max_by("near.distance", distance_rank).alias("farthest_km"),
        )
    )


def compare_sets_with_peers(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compare each set's mean DEC with its ten nearest peers by consumers, population and rain."""
    parts = OutageParts(spark, data_dir, year)
    population = col("population")
    municipalities, weather = run_concurrently(
        spark, parts.municipalities, lambda: municipal_weather(spark, data_dir, year)
    )
    municipality_features = municipalities.select(
        "municipality_code", F.log(population).alias("town_size")
    ).join(
        weather.groupBy("municipality_code").agg(avg("mean_rain_mm").alias("rain")),
        "municipality_code",
        "full",
    )
    set_municipalities = (
        parts.crosswalk().select("set_id", "municipality_code").dropna().distinct()
    )
    # All municipalities cover the same months, so the mean of their means equals the overall mean.
    area_features = (
        splittable_join(
            set_municipalities, municipality_features, ["municipality_code"]
        )
        .groupBy("set_id")
        .agg(avg("town_size").alias("town_size"), avg("rain").alias("rain"))
    )
    set_metrics = annual_set_continuity(spark, data_dir, year).select(
        "set_id",
        try_divide("dec_total", "dec_months").alias("mean_dec"),
        F.log("mean_consumers").alias("consumers"),
    )
    feature_cols = ("consumers", "town_size", "rain")
    sets, feature_stats = materialize_with_metrics(
        set_metrics.join(area_features, "set_id").dropna(),
        **{
            feature: array(avg(feature), zeroifnull(stddev_pop(feature)))
            for feature in feature_cols
        },
    )
    scaled_features = {
        feature: (col(feature) - mean) / stddev if stddev >= _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in feature_stats.items()
    }
    scaled_sets = sets.withColumns(scaled_features).withColumn(
        "member", struct("set_id", "mean_dec")
    )
    peers = find_nearest_neighbours(
        scaled_sets, "member", NUM_PEERS, euclidean_space(*feature_cols)
    )
    peer_stats = peers.groupBy(col("member.set_id").alias("set_id")).agg(
        min_by("neighbour.set_id", "place").alias("nearest_peer_id"),
        max_by("distance", "place").alias("peer_radius"),
        median("neighbour.mean_dec").alias("peer_median_dec"),
    )
    comparison = sets.select("set_id", "mean_dec").join(peer_stats, "set_id", "left")
    return comparison.withColumn(
        "ratio", ratio_if_positive(col("mean_dec"), col("peer_median_dec"))
    )


def outage_hotspots(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    near_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Find regions of neighbouring municipalities with unusually long or frequent outages.

    ``z_score`` is the Getis-Ord statistic of the municipalities within ``near_km``. Each connected
    component of neighbouring hotspots is a region, identified by its smallest municipality code.
    """
    outage_means = municipality_outages(
        OutageParts(spark, data_dir, year), ["DEC", "FEC"]
    )
    points = materialize(
        outage_means.join(
            read_municipal_seats(spark, data_dir).filter(has_valid_coordinates()),
            "municipality_code",
        )
        .withColumnsRenamed({"mean_dec": "DEC", "mean_fec": "FEC"})
        .unpivot(
            ["municipality_code", GLOBE.site()],
            ["DEC", "FEC"],
            "indicator",
            "mean_value",
        )
        .dropna(subset="mean_value")
    )
    site_keys = ["indicator", "site"]
    neighbour_pairs = materialize(
        find_sites_within_radius(points.select("site.*"), near_km)
    )
    site_totals = points.groupBy("indicator", col("site").alias("other")).agg(
        count("*").alias("points"), F.sum("mean_value").alias("total")
    )
    local_stats = (
        neighbour_pairs.join(site_totals, "other")
        .groupBy(site_keys)
        .agg(
            F.sum("points").alias("near_count"),
            (F.sum("total") / F.sum("points")).alias("local_mean"),
        )
    )
    global_stats = points.groupBy("indicator").agg(
        count("*").alias("n"),
        avg("mean_value").alias("m"),
        stddev_pop("mean_value").alias("s"),
    )
    k = col("near_count")
    n = col("n")
    stddev = col("s")
    z_score = (col("local_mean") - col("m")) / stddev * sqrt(k * (n - 1) / (n - k))
    scored = materialize(
        splittable_join(points, local_stats, site_keys)
        .join(broadcast(global_stats), "indicator")
        .withColumn("z_score", when((k < n) & (stddev >= _MIN_STDDEV), z_score))
    )
    regions = _assign_hotspot_regions(
        scored.filter(col("z_score") >= HOTSPOT_Z_SCORE), neighbour_pairs
    )
    output_cols = ("mean_value", "near_count", "local_mean", "z_score", "region_id")
    joined = splittable_join(scored, regions, site_keys, "left")
    return joined.select("indicator", "municipality_code", *output_cols)


def _assign_hotspot_regions(
    hotspots: DataFrame, neighbour_pairs: DataFrame
) -> DataFrame:
    """Assign each indicator and hotspot site a ``region_id``: its component's smallest code."""
    node = F.min(concat("indicator", "municipality_code")).alias("node")
    sites = hotspots.groupBy("indicator", "site").agg(node)
    neighbour_sites = sites.toDF("indicator", "other", "mate")
    edges = neighbour_pairs.join(sites, "site").join(
        neighbour_sites, ["indicator", "other"]
    )
    site_components = sites.join(
        connected_components(edges, "node", "mate"), "node", "left"
    )
    region_id = substr(coalesce("component", "node"), length("indicator") + 1)
    return site_components.select("indicator", "site", region_id.alias("region_id"))
