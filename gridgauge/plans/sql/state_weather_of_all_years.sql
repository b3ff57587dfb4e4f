-- Monthly weather per state.
SELECT
    state, year, month,
    avg(total_rain_mm) AS mean_rain_mm,
    max(max_gust_ms) AS max_gust_ms,
    CAST(sum(heavy_rain_hours) AS BIGINT) AS heavy_rain_hours,
    count(DISTINCT station) AS station_count
FROM station_months_of_all_years GROUP BY ALL
