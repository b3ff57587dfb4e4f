"""Join strategies for large tables and skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from gridgauge.functions.statistics import sum_or_zero
from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.storage.workspace import materialize, materialize_with_metrics

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 1000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its measured size and metrics."""

    rows: DataFrame
    size_bytes: int
    metrics: Mapping

    @classmethod
    def of(cls, rows: DataFrame, /, **metrics: Column) -> "Lookup":
        """Materialize the rows, collecting their JSON-serialized size and any named metrics."""
        json_size = sum_or_zero(octet_length(to_json(struct(*rows.columns))))
        materialized, observed = materialize_with_metrics(
            rows, size_bytes=json_size, **metrics
        )
        return cls(materialized, observed["size_bytes"], observed)


def left_join(
    facts: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join facts to a lookup table, using a broadcast or salted join depending on its size.

    A lookup within the limit is broadcast, which avoids shuffling the facts.
    """
    if lookup.size_bytes <= broadcast_limit_bytes:
        return facts.join(broadcast(lookup.rows), list(keys), "left")
    return salted_left_join(facts, lookup.rows, keys)


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed join only if each side comes straight from a shuffle and no later step
    relies on the join's partitioning. A side that was just aggregated by the join key breaks the
    first condition. Making the keys opaque to the optimizer, before and after the join, meets both.
    """

    def with_opaque_keys(rows: DataFrame) -> DataFrame:
        return with_columns_no_pushdown(rows, **{key: col(key) for key in keys})

    joined = with_opaque_keys(left).join(with_opaque_keys(right), list(keys), how)
    return with_opaque_keys(joined).select(joined.columns)


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle left join, salting the lookup's hot keys to spread them across tasks.

    AQE splits only the left side of a left join. Here a hot key's lookup rows are distributed
    across several salts, and its facts are replicated for every salt in use. As long as the
    list of those salts is small enough to broadcast, the facts are shuffled only once.
    """
    keys = list(keys)
    salt_counts = lookup.groupBy(keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = Lookup.of(salt_counts.filter("_salts > 1").dropna(), keys=count("*"))
    if not hot_keys.metrics["keys"]:
        return splittable_join(facts, lookup, keys, "left")

    salt = pmod(xxhash64(*lookup.columns, "_bundle"), coalesce("_salts", lit(1)))
    lookup_chunks = _group_duplicate_rows(lookup, rows_per_salt)
    salted = materialize(
        _plain_left_join(lookup_chunks, hot_keys, keys).withColumn("_salt", salt)
    )
    salts_in_use = Lookup.of(
        salted.filter("_salts > 1").select(*keys, "_salt").distinct()
    )
    replicated_facts = _plain_left_join(facts, salts_in_use, keys).fillna({"_salt": 0})
    return (
        splittable_join(replicated_facts, salted, [*keys, "_salt"], "left")
        .withColumn("_copies", explode_outer(sequence(lit(1), "_copies")))
        .drop("_salt", "_salts", "_bundle", "_copies")
    )


def _plain_left_join(rows: DataFrame, lookup: Lookup, keys: list[str]) -> DataFrame:
    if lookup.size_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup.rows), keys, "left")
    return splittable_join(rows, lookup.rows, keys, "left")


def _group_duplicate_rows(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Collapse duplicate rows into numbered chunks that can hash to different salts.

    A random salt would also spread duplicates, but is not deterministic across task retries.
    """
    row_counts = rows.groupBy(rows.columns).agg(count("*").alias("_copies"))
    chunk_offsets = explode(sequence(lit(0), col("_copies") - 1, lit(chunk_size)))
    copies = least(col("_copies") - col("_bundle"), lit(chunk_size))
    return row_counts.withColumn("_bundle", chunk_offsets).withColumn("_copies", copies)
