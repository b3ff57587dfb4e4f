-- Six or more unheard hours, up to the next heard hour or the latest hour heard anywhere.
WITH heard AS (
    SELECT
        station_code,
        observed_at + INTERVAL 1 HOUR AS silent_from,
        lead(observed_at) OVER (PARTITION BY station_code ORDER BY observed_at) AS resumed_at,
        max(observed_at) OVER () + INTERVAL 1 HOUR AS after_horizon
    FROM feed_readings
)
SELECT
    station_code,
    silent_from,
    date_diff('hour', silent_from, coalesce(resumed_at, after_horizon)) AS silent_hours,
    resumed_at
FROM heard WHERE silent_hours >= 6
