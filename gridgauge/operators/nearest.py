"""Exact k-nearest-neighbour search that is robust to spatial skew.

The targets adjacent to a site on a space-filling curve give an upper bound on its search radius.
Each site then searches a grid with cells sized to that radius, so the number of comparisons
stays small in both dense and sparse regions. Points at the same site share one search.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from gridgauge.operators.joins import splittable_join
from gridgauge.operators.ordering import top_n_per_group, with_running_totals
from gridgauge.operators.spaces import GLOBE, Space
from gridgauge.storage.workspace import materialize, materialize_with_metrics

# Distances are compared at this many decimal places, with ties broken by the smaller target.
DISTANCE_DECIMALS = 6

_TIE_MARGIN = 2 * 10**-DISTANCE_DECIMALS
_AXES = ("x", "y", "z")
_SITE_KEYS = ["scope", "site"]


def find_nearest_neighbours(
    points: DataFrame, id_col: str, k: int, space: Space = GLOBE
) -> DataFrame:
    """Return the rank (``place``), ``neighbour`` and ``distance`` of each point's ``k`` neighbours.

    ``points`` must have unique IDs and valid coordinates. Self-matches are excluded.
    """
    points = points.select(id_col, *space.coordinates)
    point_id = col(id_col)
    matches = with_nearest(points, points.withColumn("target", point_id), k + 1, space)
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.target != point_id), 1, k
    )
    exploded = matches.select(
        point_id, posexplode(neighbours).alias("position", "near")
    )
    rank = (col("position") + 1).alias("place")
    return exploded.select(
        point_id, rank, col("near.target").alias("neighbour"), "near.distance"
    )


def with_nearest(
    points: DataFrame,
    targets: DataFrame,
    k: int,
    space: Space,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``nearest``: up to ``k`` structs of ``target`` and ``distance``, sorted by distance.

    Both inputs need valid coordinates, and ``targets`` needs a ``target`` column of a sortable type.
    Targets must match on the non-null ``within`` columns; unmatched points are dropped.
    Both inputs are read twice.
    """

    def with_site_keys(df: DataFrame) -> DataFrame:
        return df.select("*", struct(lit(0), *within).alias("scope"), space.site())

    # Targets at the same site tie on distance, so only the k smallest can be selected.
    candidates = top_n_per_group(
        with_site_keys(targets).select(*_SITE_KEYS, "target"), _SITE_KEYS, ["target"], k
    )
    sites = with_site_keys(points).select(_SITE_KEYS).distinct()
    sites_and_targets = candidates.drop("target").unionByName(
        sites, allowMissingColumns=True
    )
    pairs = _join_within_radius(
        _with_search_radius(sites_and_targets, k, space), candidates, space
    )
    nearest = (
        top_n_per_group(pairs, _SITE_KEYS, ["rounded", "target"], k)
        .groupBy(_SITE_KEYS)
        .agg(
            sort_array(collect_list(struct("rounded", "target", "distance"))).alias(
                "nearest"
            )
        )
    )
    return splittable_join(with_site_keys(points), nearest, _SITE_KEYS).select(
        *points.columns, "nearest"
    )


def find_sites_within_radius(
    points: DataFrame, radius: float, space: Space = GLOBE
) -> DataFrame:
    """Pair each distinct ``site`` with every ``other`` site within the radius, including itself."""
    sites = materialize(points.select(lit(0).alias("scope"), space.site()).distinct())
    query_sites = sites.withColumn("radius", lit(radius + _TIE_MARGIN))
    pairs = _join_within_radius(
        query_sites, sites.withColumn("target", col("site")), space
    )
    return pairs.filter(col("rounded") <= radius).select(
        "site", col("target").alias("other")
    )


def _with_search_radius(
    sites_and_targets: DataFrame, k: int, space: Space
) -> DataFrame:
    """Add a ``radius`` per site that covers ``k`` targets (or all, if fewer), including ties.

    The curve is split into blocks of ``k`` targets. Each site checks its own and adjacent blocks.
    """
    is_target = isnotnull("place")
    curve_points = sites_and_targets.withColumns(
        {"curve": space.curve(col("site")), "n": is_target.cast("int")}
    )
    running_counts = with_running_totals(
        curve_points, ["scope"], ["curve", "site", "place"], ["n"]
    )
    block = floor((col("running_n") - 1) / k)
    nearby_targets = (
        running_counts.filter(is_target)
        .withColumn("block", explode(array(block - 1, block, block + 1)))
        .groupBy("scope", "block")
        .agg(collect_list("site").alias("around"))
    )
    sites = running_counts.filter(~is_target).select(*_SITE_KEYS, block.alias("block"))
    distances = sort_array(
        transform(
            "around", lambda target_site: space.distance(col("site"), target_site)
        )
    )
    radius = array_max(F.slice(distances, 1, k)) + _TIE_MARGIN
    return splittable_join(sites, nearby_targets, ["scope", "block"]).select(
        *_SITE_KEYS, radius.alias("radius")
    )


def _join_within_radius(
    sites: DataFrame, targets: DataFrame, space: Space
) -> DataFrame:
    """Join each site to the targets in its radius, adding ``distance`` and its ``rounded`` value.

    Grid cells at a site's ``level`` are at least as wide as its search diameter, so it probes at
    most eight. Targets are indexed once per level in use, of which there are fewer than forty.
    """
    radius = col("radius")
    cell_width = F.pow(lit(2), "level")
    position = dict(zip(_AXES, space.position(col("site"))))
    probes, metrics = materialize_with_metrics(
        sites.withColumns({**position, "level": ceil(log2(2 * radius))}),
        levels=collect_set("level"),
    )

    def to_cell(coordinate: Column) -> Column:
        return floor(coordinate / cell_width)

    for axis in _AXES:
        cell_range = sequence(to_cell(col(axis) - radius), to_cell(col(axis) + radius))
        probes = probes.withColumn(axis, explode(cell_range))
    levels = lit(metrics["levels"]).cast("array<long>")
    indexed_targets = targets.withColumn("level", explode(levels)).select(
        "scope",
        "target",
        col("site").alias("other"),
        "level",
        *(to_cell(coordinate).alias(axis) for axis, coordinate in position.items()),
    )
    distance = space.distance(col("site"), col("other"))
    return (
        probes.join(indexed_targets, ["scope", "level", *_AXES])
        .filter(distance <= radius)
        .select(*_SITE_KEYS, "target", distance.alias("distance"))
        .withColumn("rounded", F.round("distance", DISTANCE_DECIMALS))
    )
