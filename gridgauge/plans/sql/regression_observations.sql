-- What the regression of outages on rain, gusts and town size is fitted to.
SELECT
    indicator, state, set_id, month, mean_rain_mm, max_gust_ms,
    avg(DISTINCT ln(population)) AS log_population,
    ln(1 + avg(DISTINCT value)) AS target
FROM outage_table
WHERE indicator IN ('DEC', 'FEC') AND value >= 0 AND population > 0
  AND mean_rain_mm IS NOT NULL AND max_gust_ms IS NOT NULL
GROUP BY ALL
