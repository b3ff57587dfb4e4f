"""Check that every job expressible in SQL returns the same rows as its SQL definition."""

import pytest

from gridgauge.plans import (
    anomalies,
    audits,
    backfill,
    continuity,
    current_values,
    dashboard,
    live_rain,
    local_conditions,
    municipalities,
    outage_table,
    quarantine,
    rain_indices,
    report_history,
    service_areas,
    source_quality,
    states,
    trends,
    upsert,
    variance,
    weather,
    weather_effects,
    weather_quality,
    weather_refresh,
)
from gridgauge.sources import (
    crosswalk,
    deliveries,
    feed,
    indicators,
    population,
    stations,
)
from gridgauge.streaming import (
    daily_weather,
    feed_ingest,
    feed_traffic,
    outage_rows,
    rain_episodes,
    silences,
    state_weather,
    storm_alerts,
    utility_totals,
)
from tests.support.comparing import assert_matches_definition
from tests.support.running import run_jobs_concurrently

DEFINITIONS = {
    anomalies.outlier_set_months: "outlier_set_months",
    anomalies.chronic_outage_streaks: "chronic_outage_streaks",
    audits.join_miss_audit: "join_miss_audit",
    audits.output_summary: "output_summary",
    audits.unmatched_join_keys: "unmatched_join_keys",
    backfill.backfill_outage_years: "outage_years_summary",
    continuity.annual_set_continuity: "annual_set_continuity",
    continuity.utility_continuity_rollup: "utility_continuity_rollup",
    continuity.worst_sets_per_state: "worst_sets_per_state",
    continuity.rolling_twelve_month_continuity: "rolling_twelve_month_continuity",
    continuity.standing_within_utility: "standing_within_utility",
    continuity.outage_burden_concentration: "outage_burden_concentration",
    current_values.current_indicator_values: "current_indicator_values",
    current_values.set_month_measures: "set_month_measures",
    dashboard.dashboard_extract: "dashboard_extract",
    live_rain.peak_24_hour_rain: "peak_24_hour_rain",
    live_rain.nearest_stations: "nearest_stations",
    live_rain.fill_rain_from_neighbours: "rain_estimates",
    live_rain.check_rain_gauges: "rain_gauge_checks",
    local_conditions.municipal_weather: "municipal_weather",
    local_conditions.compare_sets_with_peers: "peer_comparison",
    local_conditions.outage_hotspots: "outage_hotspots",
    variance.outage_variance_by_level: "variance_by_level",
    municipalities.municipality_outage_profile: "municipality_outage_profile",
    municipalities.population_vs_duration: "population_vs_duration",
    municipalities.duration_by_population_band: "duration_by_population_band",
    outage_table.build_outage_table: "outage_table",
    outage_table.export_dashboard_csv: "exported_outages",
    quarantine.quarantine_indicator_rows: "quarantined_rows",
    rain_indices.station_rain_indices: "station_rain_indices",
    report_history.set_label_history: "set_label_history",
    report_history.indicator_revision_log: "indicator_revision_log",
    report_history.missing_indicator_months: "missing_indicator_months",
    service_areas.suggest_municipality_codes: "municipality_code_suggestions",
    service_areas.service_area_groups: "service_area_groups",
    source_quality.inconsistent_set_months: "inconsistent_set_months",
    source_quality.utility_reporting_delays: "utility_reporting_delays",
    source_quality.duplicate_station_files: "duplicate_station_files",
    states.rank_states_by_duration: "states_by_duration",
    states.rank_states_by_frequency: "states_by_frequency",
    states.consumer_weighted_state_means: "consumer_weighted_state_means",
    states.state_rank_sensitivity: "state_rank_sensitivity",
    states.state_scorecard: "state_scorecard",
    states.state_ranks_with_decimal_points: "state_ranks_with_decimal_points",
    states.state_year_over_year: "state_year_over_year",
    trends.set_duration_trends: "set_duration_trends",
    trends.state_change_breakdown: "state_change_breakdown",
    upsert.upsert_indicator_deliveries: "values_after_deliveries",
    weather.load_state_weather: "state_weather",
    weather.station_month_weather: "station_month_weather",
    weather.weather_coverage: "weather_coverage",
    weather_effects.rain_vs_frequency: "rain_vs_frequency",
    weather_effects.rain_effect_within_states: "rain_effect_within_states",
    weather_effects.weather_indicator_correlations: "weather_indicator_correlations",
    weather_effects.external_cause_share: "external_cause_share",
    weather_quality.screened_state_weather: "screened_state_weather",
    weather_quality.station_completeness: "station_completeness",
    weather_refresh.refresh_weather_from_new_files: "refreshed_weather",
    crosswalk.load_crosswalk: "crosswalk",
    crosswalk.crosswalk_fanout_profile: "crosswalk_fanout_profile",
    deliveries.ingest_indicator_files: "delivered_reports",
    feed.clean_feed_readings: "feed_readings",
    indicators.load_indicators: "indicators",
    indicators.indicator_filter_audit: "indicator_filter_audit",
    population.load_population: "municipal_population",
    population.workbook_header_candidates: "workbook_header_candidates",
    population.population_load_audit: "population_load_audit",
    stations.load_station_readings: "station_readings",
    stations.rejected_station_files: "rejected_station_files",
    stations.station_catalog: "station_catalog",
    stations.station_file_layouts: "station_file_layouts",
    daily_weather.stream_daily_state_weather: "daily_state_weather",
    feed_ingest.stream_feed_ingest: "routed_messages",
    feed_traffic.stream_feed_traffic: "feed_traffic",
    outage_rows.stream_outage_table: "outage_table",
    rain_episodes.stream_rain_episodes: "rain_episodes",
    silences.stream_station_silences: "station_silences",
    state_weather.stream_state_weather: "state_weather",
    storm_alerts.stream_storm_alerts: "storm_alerts",
    utility_totals.stream_utility_year_to_date: "utility_year_totals",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from run_jobs_concurrently(
        request, lambda job: job(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("job", DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_sql_definition(results, data_dir, job):
    assert_matches_definition(results[job].result(), DEFINITIONS[job], data_dir)
