-- Monthly totals per station, each year from the files in its own folder.
SELECT
    state, station, station_code, year, month,
    coalesce(sum(rain_mm), 0) AS total_rain_mm,
    max(gust_ms) AS max_gust_ms,
    count(*) FILTER (rain_mm >= 10) AS heavy_rain_hours
FROM readings_of_all_years
WHERE year = folder_year AND state IS NOT NULL AND station IS NOT NULL AND station_code IS NOT NULL
GROUP BY ALL
