-- The municipal seats that have possible coordinates.
SELECT
    municipality_code, measure_number(latitude_text) AS lat, measure_number(longitude_text) AS lon
FROM municipality_locations WHERE abs(lat) <= 90 AND abs(lon) <= 180
