"""The jobs that the command line offers. Each takes a session and a data folder."""

from gridgauge.models import bad_months, forecast, gusts, seasons
from gridgauge.plans import (
    anomalies,
    audits,
    backfill,
    continuity,
    current_values,
    dashboard,
    file_ledger,
    live_rain,
    local_conditions,
    municipalities,
    outage_table,
    quarantine,
    rain_indices,
    report_history,
    service_areas,
    sketches,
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
    workbooks,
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

JOBS = (
    crosswalk.load_crosswalk,
    crosswalk.crosswalk_fanout_profile,
    deliveries.ingest_indicator_files,
    feed.clean_feed_readings,
    indicators.load_indicators,
    indicators.indicator_filter_audit,
    population.load_population,
    population.load_regional_population,
    population.workbook_header_candidates,
    population.population_load_audit,
    stations.load_station_readings,
    stations.rejected_station_files,
    stations.station_catalog,
    stations.station_file_layouts,
    workbooks.decode_workbook_cells,
    anomalies.outlier_set_months,
    anomalies.chronic_outage_streaks,
    audits.join_miss_audit,
    audits.output_summary,
    audits.unmatched_join_keys,
    backfill.backfill_outage_years,
    continuity.annual_set_continuity,
    continuity.utility_continuity_rollup,
    continuity.worst_sets_per_state,
    continuity.rolling_twelve_month_continuity,
    continuity.standing_within_utility,
    continuity.outage_burden_concentration,
    current_values.current_indicator_values,
    current_values.set_month_measures,
    dashboard.dashboard_extract,
    live_rain.peak_24_hour_rain,
    live_rain.nearest_stations,
    live_rain.fill_rain_from_neighbours,
    live_rain.check_rain_gauges,
    file_ledger.source_file_ledger,
    local_conditions.municipal_weather,
    local_conditions.compare_sets_with_peers,
    local_conditions.outage_hotspots,
    municipalities.municipality_outage_profile,
    municipalities.population_vs_duration,
    municipalities.duration_by_population_band,
    outage_table.build_outage_table,
    outage_table.export_dashboard_csv,
    quarantine.quarantine_indicator_rows,
    rain_indices.station_rain_indices,
    report_history.set_label_history,
    report_history.indicator_revision_log,
    report_history.missing_indicator_months,
    service_areas.suggest_municipality_codes,
    service_areas.service_area_groups,
    service_areas.allocate_consumers,
    sketches.approx_indicator_quantiles,
    sketches.approx_sets_hit_by_external_causes,
    sketches.approx_frequent_values,
    source_quality.inconsistent_set_months,
    source_quality.utility_reporting_delays,
    source_quality.duplicate_station_files,
    source_quality.regional_population_differences,
    states.rank_states_by_duration,
    states.rank_states_by_frequency,
    states.consumer_weighted_state_means,
    states.state_scorecard,
    states.state_rank_sensitivity,
    states.state_ranks_with_decimal_points,
    states.state_year_over_year,
    states.state_duration_intervals,
    trends.set_duration_trends,
    trends.state_change_breakdown,
    upsert.upsert_indicator_deliveries,
    variance.outage_variance_by_level,
    weather.load_state_weather,
    weather.station_month_weather,
    weather.weather_coverage,
    weather_effects.rain_vs_frequency,
    weather_effects.weather_indicator_correlations,
    weather_effects.external_cause_share,
    weather_effects.outage_driver_regression,
    weather_effects.rain_effect_within_states,
    weather_quality.screened_state_weather,
    weather_quality.station_completeness,
    weather_refresh.refresh_weather_from_new_files,
    bad_months.predict_bad_months,
    forecast.forecast_set_duration,
    gusts.impute_missing_gusts,
    seasons.season_adjusted_set_levels,
    seasons.cluster_seasonal_profiles,
    daily_weather.stream_daily_state_weather,
    feed_ingest.stream_feed_ingest,
    feed_traffic.stream_feed_traffic,
    outage_rows.stream_outage_table,
    rain_episodes.stream_rain_episodes,
    silences.stream_station_silences,
    state_weather.stream_state_weather,
    storm_alerts.stream_storm_alerts,
    utility_totals.stream_utility_year_to_date,
)
