-- The distance-weighted rain of the neighbours, for each hour without a rain value.
WITH readings AS (
    SELECT station_code, observed_at, rain_mm FROM feed_readings WHERE year(observed_at) = 2025
), measured AS (
    SELECT * FROM readings WHERE rain_mm IS NOT NULL
), gaps AS (
    SELECT * FROM (
        SELECT
            station_code,
            unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR))
                AS observed_at
        FROM readings GROUP BY station_code
    ) ANTI JOIN measured USING (station_code, observed_at)
)
SELECT
    gaps.station_code,
    gaps.observed_at,
    count(rain_mm) AS donor_count,
    sum(rain_mm / greatest(distance_km, 1) ** 2)
        / sum(1 / greatest(distance_km, 1) ** 2) FILTER (rain_mm IS NOT NULL) AS estimated_rain_mm
FROM gaps
JOIN nearest_stations USING (station_code)
LEFT JOIN measured
  ON measured.station_code = neighbour_code AND measured.observed_at = gaps.observed_at
GROUP BY ALL
