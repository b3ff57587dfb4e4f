-- Every hour of the year for every station, summed up by month.
WITH present AS (
    SELECT station_code, observed_at, count(*) AS copies, bool_or(rain_mm >= 0) AS has_rain
    FROM station_readings
    WHERE station_code IS NOT NULL AND year(observed_at) = 2025
    GROUP BY ALL
), expected AS (
    SELECT
        station_code,
        unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR))
            AS observed_at
    FROM (SELECT DISTINCT station_code FROM present)
), hours AS (
    SELECT
        *,
        month(observed_at) AS month,
        count(copies) OVER (PARTITION BY station_code ORDER BY observed_at) AS present_so_far
    FROM expected LEFT JOIN present USING (station_code, observed_at)
), gaps AS (
    SELECT
        *,
        count(*) FILTER (copies IS NULL)
            OVER (PARTITION BY station_code, month, present_so_far) AS gap
    FROM hours
)
SELECT
    station_code, month,
    count(*) AS hours_expected,
    count(copies) AS hours_present,
    count(*) FILTER (has_rain) AS hours_with_rain_value,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS repeated_rows,
    max(gap) AS longest_gap_hours
FROM gaps GROUP BY ALL
