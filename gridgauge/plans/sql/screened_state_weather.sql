-- State weather from the station-months that have a rain value in four fifths of their hours.
WITH pooled AS (
    SELECT state, station_code, observed_at, rain_mm, gust_ms FROM station_readings
    UNION ALL
    SELECT state, station_code, observed_at, rain_mm, gust_ms FROM feed_readings
), hours AS (
    SELECT
        state, station_code, observed_at,
        max(rain_mm) FILTER (rain_mm >= 0) AS rain,
        max(gust_ms) FILTER (gust_ms >= 0) AS gust
    FROM pooled
    WHERE state IS NOT NULL AND station_code IS NOT NULL AND year(observed_at) = 2025
    GROUP BY ALL
), stations AS (
    SELECT
        state, station_code, month(observed_at) AS month,
        5 * count(rain) >= 4 * 24 * day(last_day(min(observed_at))) AS used,
        sum(rain) AS total, max(gust) AS strongest, count(*) FILTER (rain >= 10) AS heavy
    FROM hours GROUP BY ALL
)
SELECT
    state, month,
    count(*) AS stations_seen,
    count(*) FILTER (used) AS stations_used,
    avg(total) FILTER (used) AS mean_rain_mm,
    max(strongest) FILTER (used) AS max_gust_ms,
    CAST(coalesce(sum(heavy) FILTER (used), 0) AS BIGINT) AS heavy_rain_hours
FROM stations GROUP BY ALL
