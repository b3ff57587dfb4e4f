-- Hours of heavy rain within three hours of a strong gust at the same station.
SELECT
    station_code, wet.observed_at, wet.state, wet.rain_mm,
    count(*) AS gust_hours,
    max(windy.gust_ms) AS max_gust_ms
FROM feed_readings AS wet JOIN feed_readings AS windy USING (station_code)
WHERE wet.rain_mm >= 10 AND windy.gust_ms >= 15
  AND abs(date_diff('hour', wet.observed_at, windy.observed_at)) <= 3
GROUP BY ALL
