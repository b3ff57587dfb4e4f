-- Each located municipality's weather per month, from the three nearest of all placed stations.
WITH placed AS (
    SELECT state, station, station_code, latitude, longitude
    FROM station_catalog
    WHERE folder_year = 2025 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY state, station, station_code ORDER BY file_path) = 1
), pairs AS (
    SELECT
        *,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2
        ))) AS km
    FROM station_month_weather JOIN placed USING (state, station, station_code)
    CROSS JOIN located_seats
    WHERE total_rain_mm >= 0
), nearest AS (
    SELECT *, row_number() OVER nearest_first AS place
    FROM pairs
    WINDOW nearest_first AS (
        PARTITION BY municipality_code, year, month
        ORDER BY round(km, 6), station_code, state, station
    )
    QUALIFY place <= 3
)
SELECT
    municipality_code, year, month,
    avg(total_rain_mm) AS mean_rain_mm,
    max(max_gust_ms) AS max_gust_ms,
    CAST(sum(heavy_rain_hours) AS BIGINT) AS heavy_rain_hours,
    count(*) AS station_count,
    arg_min(station_code, place) AS nearest_station_code,
    arg_min(km, place) AS nearest_km,
    arg_max(km, place) AS farthest_km
FROM nearest GROUP BY ALL
