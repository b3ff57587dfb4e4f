-- Each live station's monthly rain beside the distance-weighted rain of its neighbours.
WITH daily AS (
    SELECT
        station_code, CAST(observed_at AS DATE) AS day,
        sum(rain_mm) AS total, count(*) AS hour_count
    FROM feed_readings WHERE rain_mm IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT
        own.station_code, own.day, own.total,
        sum(own.hour_count * other.total / other.hour_count / greatest(distance_km, 1) ** 2)
            / sum(1 / greatest(distance_km, 1) ** 2) AS expected
    FROM daily AS own
    JOIN nearest_stations USING (station_code)
    JOIN daily AS other ON other.station_code = neighbour_code AND other.day = own.day
    GROUP BY ALL
), monthly AS (
    SELECT
        station_code, CAST(date_trunc('month', day) AS DATE) AS month_start,
        count(*) AS days_compared, sum(total) AS measured_mm, sum(expected) AS expected_mm
    FROM compared GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN round(expected_mm - greatest(4 * measured_mm, 20), 6) > 0 THEN 'too_dry'
        WHEN round(measured_mm - greatest(4 * expected_mm, 20), 6) > 0 THEN 'too_wet'
        ELSE 'plausible'
    END AS verdict
FROM monthly
