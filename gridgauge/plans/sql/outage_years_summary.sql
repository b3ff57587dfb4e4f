-- The outage table of every year, summed up by month and indicator.
SELECT
    year, month, indicator,
    count(*) AS row_count,
    sum(value) AS value_sum,
    count(DISTINCT set_id) AS set_count,
    count(*) FILTER (mean_rain_mm IS NULL) AS rows_without_weather,
    avg(mean_rain_mm) AS mean_rain_mm
FROM outages_of_all_years GROUP BY ALL
