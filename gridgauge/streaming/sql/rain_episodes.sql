-- Chains of wet hours, each at most six hours after the one before.
WITH wet AS (
    SELECT
        *,
        observed_at > INTERVAL 6 HOURS
            + lag(observed_at) OVER (PARTITION BY station_code ORDER BY observed_at) AS after_pause
    FROM feed_readings WHERE rain_mm > 0
), marked AS (
    SELECT
        *,
        count(*) FILTER (after_pause)
            OVER (PARTITION BY station_code ORDER BY observed_at) AS episode
    FROM wet
)
SELECT
    station_code,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    count(*) AS wet_hours,
    sum(rain_mm) AS total_rain_mm,
    max(rain_mm) AS peak_rain_mm,
    count(*) FILTER (rain_mm >= 10) AS heavy_rain_hours
FROM marked GROUP BY station_code, episode
