-- Each report with its municipalities, their population and their state's weather.
SELECT
    set_id, set_name, utility, municipality_code, municipality_name, state, year, month,
    indicator, value, population, mean_rain_mm, max_gust_ms, heavy_rain_hours, station_count
FROM indicators_of_all_years
LEFT JOIN crosswalk USING (set_id)
LEFT JOIN municipal_population USING (municipality_code)
LEFT JOIN state_weather_of_all_years USING (state, year, month)
