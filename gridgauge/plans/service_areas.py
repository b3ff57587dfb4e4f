"""Service area analyses on the crosswalk: fuzzy matching, set grouping and consumer allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    zeroifnull,
)

from gridgauge.defaults import YEAR
from gridgauge.functions.text import fold_text
from gridgauge.operators.components import connected_components
from gridgauge.operators.edit_distance import edit_distance_join
from gridgauge.operators.joins import splittable_join
from gridgauge.operators.proportional_fit import fit_to_margins
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.plans.current_values import read_set_months
from gridgauge.plans.outage_parts import OutageParts
from gridgauge.sources.crosswalk import crosswalk
from gridgauge.sources.population import load_population
from gridgauge.storage.workspace import materialize

MAX_NAME_EDITS = 2
ALLOCATION_PASSES = 10

_MUNICIPALITY_KEY = ["municipality_code"]


def suggest_municipality_codes(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Suggest the closest name match for each crosswalk code missing from the population table."""
    municipalities = load_population(spark, data_dir).dropna(subset="municipality_code")
    unmatched = splittable_join(
        crosswalk(spark, data_dir), municipalities, _MUNICIPALITY_KEY, "anti"
    )
    unmatched_names = materialize(
        _distinct_normalized_names(unmatched, "crosswalk_name")
    )
    reference_names = materialize(
        _distinct_normalized_names(municipalities, "municipality_name")
    ).toDF("code", "name")

    matches = edit_distance_join(
        unmatched_names.select("folded_name").distinct(),
        "folded_name",
        reference_names,
        "name",
        max_edits,
    )
    match_cols = ("distance", "suggested_code", "candidate_count")
    best_matches = (
        matches.groupBy("folded_name", "distance")
        .agg(
            F.min("code").alias("suggested_code"),
            count_distinct("code").alias("candidate_count"),
        )
        .groupBy("folded_name")
        .agg(F.min(struct(*match_cols)).alias("best"))
    )
    return splittable_join(
        unmatched_names, best_matches, ["folded_name"], "left"
    ).select(
        "municipality_code",
        "folded_name",
        "best.suggested_code",
        "best.distance",
        zeroifnull("best.candidate_count").alias("candidate_count"),
    )


def service_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sets that share municipalities, directly or transitively."""
    links = (
        crosswalk(spark, data_dir)
        .select("set_id", "municipality_code")
        .dropna(subset="set_id")
    )
    # Linking each set to its municipality's lowest set ID connects them without a pairwise join.
    first_sets = (
        links.dropna()
        .groupBy(_MUNICIPALITY_KEY)
        .agg(F.min("set_id").alias("first_set"))
    )
    edges = splittable_join(links, first_sets, _MUNICIPALITY_KEY)
    components = connected_components(edges, "set_id", "first_set")

    # Count each municipality once, under its lowest set ID.
    sets = (
        links.select("set_id", lit(0).alias("codes"))
        .union(first_sets.select("first_set", lit(1)))
        .groupBy("set_id")
        .agg(F.sum("codes").alias("codes"))
    )
    set_groups = materialize(
        sets.join(components, col("set_id") == col("node"), "left").select(
            "set_id", coalesce("component", "set_id").alias("group_id"), "codes"
        )
    )
    group_sizes = set_groups.groupBy("group_id").agg(
        count("*").alias("set_count"), F.sum("codes").alias("municipality_count")
    )
    return splittable_join(set_groups, group_sizes, ["group_id"]).select(
        "set_id", "group_id", "set_count", "municipality_count"
    )


def allocate_consumers(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    passes: int = ALLOCATION_PASSES,
) -> DataFrame:
    """Allocate each set's consumers and outage hours to its municipalities by population."""
    parts = OutageParts(spark, data_dir, year)
    sets = (
        read_set_months(spark, data_dir, ["DEC", "NumCon"], year)
        .groupBy("set_id")
        .agg(
            avg("consumers").alias("mean_consumers"),
            F.sum("dec_value").alias("dec_total"),
        )
    )
    set_municipalities = (
        parts.crosswalk().select("set_id", "municipality_code").distinct()
    )
    municipalities = parts.municipalities().select("municipality_code", "population")
    pairs = splittable_join(
        set_municipalities, sets.filter(col("mean_consumers") > 0), ["set_id"]
    )
    pairs = splittable_join(
        pairs, municipalities.filter(col("population") > 0), _MUNICIPALITY_KEY
    )
    margins = {"municipality_code": "population", "set_id": "mean_consumers"}
    return fit_to_margins(pairs, margins, passes).select(
        "set_id",
        "municipality_code",
        col("amount").alias("consumers"),
        (col("amount") * col("dec_total")).alias("consumer_hours"),
    )


def _distinct_normalized_names(df: DataFrame, name_col: str) -> DataFrame:
    """Return distinct (code, normalized name) pairs, excluding empty normalized names."""
    raw_names = df.select("municipality_code", name_col)
    normalized = with_columns_no_pushdown(
        raw_names, folded_name=fold_text(col(name_col))
    ).drop(name_col)
    return normalized.filter(col("folded_name") != "").distinct()
