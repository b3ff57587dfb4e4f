"""Tests for the revision log when reports exceed the per-task row limit."""

from gridgauge.operators import grouping
from gridgauge.plans.report_history import indicator_revision_log
from tests.support.comparing import assert_matches_definition


def test_reports_are_shuffled_once_without_map_side_aggregation(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    revisions_df = indicator_revision_log(spark, awkward_dir)

    revisions_df.explain()
    _, *upstream_stages = capsys.readouterr().out.split("Exchange")
    assert len(upstream_stages) == 1 and "Aggregate" not in upstream_stages[0]
    assert_matches_definition(revisions_df, "indicator_revision_log", awkward_dir)
