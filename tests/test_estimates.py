"""Test model fitting and estimation jobs against brute-force results or held-out data."""

import itertools
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gridgauge.models.bad_months import predict_bad_months, evaluate_predictions
from gridgauge.models.forecast import forecast_set_duration
from gridgauge.models.gusts import impute_missing_gusts
from gridgauge.models.seasons import (
    cluster_seasonal_profiles,
    season_adjusted_set_levels,
)
from gridgauge.plans import sketches
from gridgauge.plans.service_areas import allocate_consumers
from gridgauge.plans.states import state_duration_intervals
from gridgauge.plans.weather_effects import outage_driver_regression
from tests.support.building import make_feed_message, make_indicator_row, write_tables
from tests.support.comparing import assert_rows_equal, evaluate_definition, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def evaluate_definition_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return evaluate_definition(name, data_dir).to_pandas()


def get_current_indicator_values(indicator: str, data_dir: str) -> pd.DataFrame:
    values = evaluate_definition_as_pandas("current_indicator_values", data_dir)
    return values[values.indicator == indicator].assign(
        period=lambda df: df.year * 12 + df.month
    )


def to_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    selected = df[list(columns)].astype(object)
    return list(
        selected.where(selected.notna(), None).itertuples(index=False, name=None)
    )


def test_allocation_matches_iterative_proportional_fitting(spark, data_dir):
    pairs = evaluate_definition_as_pandas("allocation_pairs", data_dir).assign(
        amount=1.0
    )
    for _ in range(10):
        for key, margin in (
            ("municipality_code", "population"),
            ("set_id", "mean_consumers"),
        ):
            pairs.amount *= pairs[margin] / pairs.groupby(key).amount.transform("sum")
    pairs["hours"] = pairs.amount * pairs.dec_total
    expected = to_tuples(pairs, "set_id", "municipality_code", "amount", "hours")
    assert_rows_equal(allocate_consumers(spark, data_dir), expected)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    terms = ["intercept", "mean_rain_mm", "max_gust_ms", "log_population"]
    expected = []
    for indicator, rows in evaluate_definition_as_pandas(
        "regression_observations", data_dir
    ).groupby("indicator"):
        coefficients, (rss,), _, _ = np.linalg.lstsq(
            rows.assign(intercept=1)[terms], rows.target
        )
        r_squared = 1 - rss / (rows.target.var(ddof=0) * len(rows))
        expected += [
            (indicator, *term, len(rows), r_squared)
            for term in zip(terms, coefficients)
        ]
    assert_rows_equal(outage_driver_regression(spark, data_dir), expected)


def test_season_adjusted_levels_match_alternating_least_squares(spark, data_dir):
    rows = (
        get_current_indicator_values("FEC", data_dir)
        .query("value >= 0")
        .assign(y=lambda df: np.log1p(df.value), b=0.0)
    )
    for _ in range(200):
        rows["a"] = (rows.y - rows.b).groupby(rows.set_id).transform("mean")
        rows["b"] = (rows.y - rows.a).groupby(rows.period).transform("mean")
    expected = [
        (set_id, len(set_rows), np.exp(set_rows.y.mean()), np.exp(set_rows.a.mean()))
        for set_id, set_rows in rows.groupby("set_id")
    ]
    assert_rows_equal(season_adjusted_set_levels(spark, data_dir), expected)


def test_confidence_intervals_contain_state_means(spark, data_dir):
    intervals = state_duration_intervals(spark, data_dir).toPandas()
    columns = ("state", "set_count", "mean_value")
    ranked = evaluate_definition_as_pandas("states_by_duration", data_dir)
    assert_rows_equal(to_tuples(intervals, *columns), to_tuples(ranked, *columns))
    assert intervals.mean_value.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    assert intervals.query("set_count == 1").eval("lower_bound == upper_bound").all()


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    reports = evaluate_definition_as_pandas("indicators", data_dir)
    groups = {}
    for utility, indicator, value in to_tuples(
        reports, "utility", "indicator", "value"
    ):
        groups.setdefault((utility, indicator), []).append(value)
    for row in sketches.approx_indicator_quantiles(spark, data_dir).collect():
        values = np.sort(groups.pop((row.utility, row.indicator)))
        assert row.row_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert abs(ranks - quantile * len(values)).min() <= 1 + 0.002 * len(values)
    assert not groups


def test_approx_distinct_set_counts_are_within_five_percent(spark, data_dir):
    affected = evaluate_definition_as_pandas("valid_reports", data_dir).query(
        "indicator == 'FECXN' and value > 0"
    )
    groups = {}
    for utility, year, set_id in to_tuples(
        affected.dropna(subset="utility"), "utility", "year", "set_id"
    ):
        keys = itertools.product((utility, None), (year, None))
        for level, key in zip(("utility_year", "utility", "year", "all"), keys):
            groups.setdefault((level, *key), []).append(set_id)
    for row in sketches.approx_sets_hit_by_external_causes(spark, data_dir).collect():
        set_ids = groups.pop((row.level, row.utility, row.year))
        assert row.report_count == len(set_ids)
        assert row.set_estimate == pytest.approx(len(set(set_ids)), rel=0.05, abs=2)
    assert not groups


def test_approx_frequent_values_have_no_false_negatives(spark, data_dir):
    reports = evaluate_definition_as_pandas("indicators", data_dir)
    frequent_values = {
        row[:2]: row
        for row in sketches.approx_frequent_values(spark, data_dir).collect()
    }
    totals = reports.indicator.value_counts()
    for key, count in reports.value_counts(["indicator", "value"]).items():
        row, total = frequent_values.pop(key, None), totals[key[0]]
        assert count >= 0.005 * total if row else count < 0.01 * total
        if row:
            assert row[2:] == (pytest.approx(count, abs=0.005 * total), total)
    assert not frequent_values


def test_clusters_converge_and_beat_peak_quarter_baseline(spark, sample_dir):
    rows = get_current_indicator_values("FEC", sample_dir).query(
        "year == 2025 and value >= 0"
    )
    monthly_fec = rows.pivot(index="set_id", columns="month", values="value").dropna()
    monthly_fec = monthly_fec[monthly_fec.sum(axis=1) > 0]
    result = cluster_seasonal_profiles(spark, sample_dir).toPandas()
    result = result.set_index("set_id").sort_index()
    assert list(result.index) == list(monthly_fec.index)
    assert np.allclose(result.fec_total, monthly_fec.sum(axis=1))
    assert (result.peak_month == monthly_fec.idxmax(axis=1)).all()

    profiles = monthly_fec.div(result.fec_total, axis=0)
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    baseline_residuals = profiles - profiles.groupby(
        (result.peak_month - 1) // 3
    ).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals.values**2).sum()


def test_forecast_covers_sets_with_sufficient_history(spark, data_dir):
    durations = get_current_indicator_values("DEC", data_dir)
    values = {
        row[:3]: row[3]
        for row in to_tuples(durations, "set_id", "year", "month", "value")
    }
    history_counts = durations.query("year < 2025").set_id.value_counts()
    expected = [
        (
            set_id,
            month,
            values.get((set_id, 2025, month)),
            values.get((set_id, 2024, month)),
        )
        for set_id in history_counts[history_counts >= 12].index
        for month in range(1, 13)
    ]
    forecasts = forecast_set_duration(spark, data_dir)
    assert_rows_equal(forecasts.drop("forecast_dec"), expected)
    assert forecasts.toPandas().forecast_dec.between(0, np.inf, inclusive="left").all()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, job_log):
    rows = forecast_set_duration(spark, sample_dir).toPandas().dropna()
    mae = (rows.forecast_dec - rows.actual_dec).abs().mean()
    assert mae <= 0.9 * (rows.last_year_dec - rows.actual_dec).abs().mean()
    assert f"{mae:.9f}"[:7] in job_log.text


def test_risk_predictions_cover_held_out_months(spark, data_dir):
    durations = get_current_indicator_values("DEC", data_dir)
    lagged = durations[["set_id"]].assign(
        period=durations.period + 1, previous=durations.value
    )
    rows = (
        durations.merge(lagged)
        .query("period >= 2025 * 12 + 7")
        .eval("bad = value >= 3")
    )
    predictions = predict_bad_months(spark, data_dir)
    assert_rows_equal(
        predictions.drop("risk"),
        to_tuples(rows, "set_id", "year", "month", "previous", "bad"),
    )
    assert predictions.toPandas().risk.between(0, 1).all()


def test_risk_model_beats_previous_month_and_constant_baselines(spark, sample_dir):
    predictions = predict_bad_months(spark, sample_dir)
    rows = predictions.toPandas()

    def compute_auc(scores: pd.Series) -> float:
        differences = scores[rows.is_bad].values[:, None] - scores[~rows.is_bad].values
        return (np.sign(differences).mean() + 1) / 2

    # No constant prediction beats the held-out positive rate, including the training positive rate.
    positive_rate = rows.is_bad.mean()
    metrics = {
        "risk_auc": compute_auc(rows.risk),
        "previous_dec_auc": compute_auc(rows.previous_dec),
        "risk_error": ((rows.risk - rows.is_bad) ** 2).mean(),
        "share_error": ((positive_rate - rows.is_bad) ** 2).mean(),
    }
    assert metrics["risk_auc"] > metrics["previous_dec_auc"]
    assert metrics["risk_error"] < metrics["share_error"]
    assert evaluate_predictions(predictions, float(positive_rate)) == pytest.approx(
        metrics
    )


@pytest.mark.parametrize(
    "job, estimate, unaffected",
    [
        (forecast_set_duration, "forecast_dec", "true"),
        (predict_bad_months, "risk", "month = 7"),
    ],
)
def test_no_data_leakage_from_target_or_later_months(
    spark, tmp_path, job, estimate, unaffected
):
    cutoff = (2025, 1) if job is forecast_set_duration else (2025, 7)

    def predict_with_offset(data_dir: Path, offset: float) -> list[tuple]:
        reports = [
            make_indicator_row(
                str(n), "DEC", *period, n * period[1] % 5 + offset * (period >= cutoff)
            )
            for n in range(6)
            for period in itertools.product((2023, 2024, 2025), range(1, 13))
        ]
        result = job(spark, write_tables(data_dir, indicator_rows=reports))
        return collect_rows(
            result.filter(unaffected).select("set_id", "month", estimate)
        )

    baseline = predict_with_offset(tmp_path / "before", 0.0)
    assert baseline
    assert_rows_equal(predict_with_offset(tmp_path / "after", 40.0), baseline)


@pytest.mark.parametrize("first_month, risk", [(1, 0.0), (6, 0.5)])
def test_risk_falls_back_to_constant_without_both_training_classes(
    spark, tmp_path, first_month, risk
):
    reports = [
        make_indicator_row("1", "DEC", 2025, month, 1.0)
        for month in range(first_month, 8)
    ]
    predictions = predict_bad_months(
        spark, write_tables(tmp_path, indicator_rows=reports)
    )
    assert_rows_equal(predictions, [("1", 2025, 7, 1.0, False, risk)])


def test_gust_imputation_halves_mean_baseline_error(spark, sample_dir):
    readings = evaluate_definition_as_pandas("feed_readings", sample_dir).dropna(
        subset="wind_ms"
    )
    is_training = (readings.observed_at < "2025-01-25") & readings.gust_ms.notna()
    rows = impute_missing_gusts(spark, sample_dir).toPandas()
    columns = ("station_code", "observed_at", "gust_ms")
    assert_rows_equal(
        to_tuples(rows, *columns), to_tuples(readings[~is_training], *columns)
    )
    assert (rows.estimated_gust_ms >= 0).all()
    baseline_mae = (rows.gust_ms - readings.gust_ms[is_training].mean()).abs().mean()
    assert (rows.gust_ms - rows.estimated_gust_ms).abs().mean() <= baseline_mae / 2


@pytest.mark.parametrize("training_hours, estimate", [(0, None), (1, 0.0), (5, 14.0)])
def test_gust_imputation_uses_only_training_gusts(
    spark, tmp_path, training_hours, estimate
):
    messages = [
        make_feed_message(n, "T", n, gust=str(2 * n), wind=str(n))
        for n in range(training_hours)
    ]
    messages.append(
        make_feed_message(
            99, "T", 24 * 24, rain=None, gust="90", wind="7", humidity=None
        )
    )
    estimates = impute_missing_gusts(
        spark, write_tables(tmp_path, station_feed=messages)
    )
    assert_rows_equal(
        estimates.select("gust_ms", "estimated_gust_ms"), [(90.0, estimate)]
    )
