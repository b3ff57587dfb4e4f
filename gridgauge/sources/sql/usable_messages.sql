-- The messages that name a station and an hour, with their state and without sentinels.
SELECT
    station_code,
    observed_at,
    cleaned(uf) AS state,
    message_id,
    CASE WHEN rain >= 0 THEN rain END AS rain_mm,
    CASE WHEN gust >= 0 THEN gust END AS gust_ms,
    CASE WHEN wind >= 0 THEN wind END AS wind_ms,
    CASE WHEN humidity >= 0 THEN humidity END AS humidity_pct,
    received_at
FROM typed_messages LEFT JOIN feed_stations USING (station_code)
WHERE station_code IS NOT NULL AND observed_at IS NOT NULL
