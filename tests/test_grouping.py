"""Tests for reducing datasets that exceed the per-task row limit."""

import pytest
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    size,
    spark_partition_id,
    when,
)

from gridgauge.operators import grouping
from gridgauge.plans import current_values, report_history, source_quality, variance
from tests.support.building import make_indicator_row, write_tables
from tests.support.comparing import assert_matches_definition, assert_rows_equal


def count_rows_per_partition(rows) -> list[int]:
    return rows.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()


def counted(rows, keys):
    return rows.groupBy(*keys).count()


def test_deduplication_uses_bounded_partitions(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    rows = [make_indicator_row(str(n), "DEC", 2025, 1, "1") for n in range(1600)]
    data_dir = write_tables(tmp_path, indicator_rows=rows)
    current_df = current_values.current_indicator_values(spark, data_dir)

    current_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    partition_sizes = count_rows_per_partition(current_df)
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 150


@pytest.mark.parametrize("others", [0, 300])
def test_hot_key_is_reduced_map_side(spark, monkeypatch, others):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    key = when(col("id") < others, col("id")).alias("key")
    input_df = spark.range(0, 1000 + others, numPartitions=2).select(key)

    def count_rows_and_partitions(df, keys):
        tagged_df = df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy(*keys).agg(count("*"), size(collect_set("task")))

    expected = [(None, 1000, 2), *((n, 1, 1) for n in range(others))]
    assert_rows_equal(
        grouping.reduce_by_key(input_df, ["key"], count_rows_and_partitions), expected
    )


def test_reduce_by_key_includes_unsampled_groups(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20_000)
    df = spark.range(50_000).selectExpr("id % 100 AS key", "least(id, 50) AS part")
    reduced_df = grouping.reduce_by_key(df, df.columns, counted, together=["part"])
    assert_rows_equal(
        reduced_df, [tuple(row) for row in counted(df, df.columns).collect()]
    )


@pytest.mark.parametrize(
    "query, name",
    [
        (current_values.current_indicator_values, "current_indicator_values"),
        (current_values.set_month_measures, "set_month_measures"),
        (report_history.set_label_history, "set_label_history"),
        (source_quality.utility_reporting_delays, "utility_reporting_delays"),
        (variance.outage_variance_by_level, "variance_by_level"),
    ],
)
def test_results_are_unchanged_with_small_tasks(
    spark, awkward_dir, monkeypatch, query, name
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    assert_matches_definition(query(spark, awkward_dir), name, awkward_dir)
