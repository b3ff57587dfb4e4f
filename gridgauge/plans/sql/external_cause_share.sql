-- The externally caused share of each state's monthly outages, beside the weather.
SELECT
    state, month,
    count(*) AS set_count,
    CASE WHEN sum(dec_value) > 0 THEN sum(decxn_value) / sum(dec_value) END AS duration_share,
    CASE WHEN sum(fec_value) > 0 THEN sum(fecxn_value) / sum(fec_value) END AS frequency_share,
    mean_rain_mm, max_gust_ms
FROM set_month_measures
JOIN set_states USING (set_id)
LEFT JOIN state_weather USING (state, year, month)
WHERE year = 2025 AND dec_value + decxn_value + fec_value + fecxn_value IS NOT NULL
GROUP BY ALL
