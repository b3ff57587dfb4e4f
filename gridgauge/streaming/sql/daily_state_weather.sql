-- Weather per state and day, from the messages that came within 24 hours.
WITH readings AS (
    SELECT * FROM usable_messages
    WHERE received_at <= observed_at + INTERVAL 24 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_code, observed_at ORDER BY received_at DESC, message_id DESC)
)
SELECT
    state,
    CAST(observed_at AS DATE) AS day,
    count(DISTINCT station_code) AS station_count,
    coalesce(sum(rain_mm), 0) / count(DISTINCT station_code) AS mean_rain_mm,
    max(gust_ms) AS max_gust_ms,
    count(*) FILTER (rain_mm >= 10) AS heavy_rain_hours
FROM readings WHERE state IS NOT NULL GROUP BY ALL
