-- The wettest 24 hours that end in each month, per live station.
WITH totals AS (
    SELECT
        station_code,
        year(observed_at) AS year,
        month(observed_at) AS month,
        observed_at AS ended_at,
        sum(rain_mm) OVER span AS rain_24h_mm,
        count(*) OVER span AS hours_counted
    FROM feed_readings WHERE rain_mm IS NOT NULL
    WINDOW span AS (
        PARTITION BY station_code ORDER BY observed_at RANGE INTERVAL 23 HOURS PRECEDING)
)
SELECT * FROM totals
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_code, year, month ORDER BY round(rain_24h_mm, 6) DESC, ended_at)
