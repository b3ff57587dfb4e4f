-- The three nearest of all other located stations.
WITH located AS (
    SELECT station_code, measure_number(latitude_text) AS lat, measure_number(longitude_text) AS lon
    FROM feed_stations WHERE abs(lat) <= 90 AND abs(lon) <= 180
), pairs AS (
    SELECT
        a.station_code,
        b.station_code AS neighbour_code,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS distance_km
    FROM located AS a JOIN located AS b ON a.station_code <> b.station_code
)
SELECT
    station_code,
    CAST(row_number() OVER nearest_first AS INTEGER) AS place,
    neighbour_code,
    distance_km
FROM pairs
WINDOW nearest_first AS (PARTITION BY station_code ORDER BY round(distance_km, 6), neighbour_code)
QUALIFY place <= 3
