-- The Getis-Ord statistic over all pairs of municipalities within 50 km, and chains of hot ones.
WITH RECURSIVE points AS (
    SELECT * FROM (
        SELECT
            municipality_code, lat, lon,
            unnest(['DEC', 'FEC']) AS indicator, unnest([mean_dec, mean_fec]) AS mean_value
        FROM municipality_outage_profile JOIN located_seats USING (municipality_code)
    ) WHERE mean_value IS NOT NULL
), near AS (
    SELECT indicator, a.municipality_code, b.municipality_code AS other, b.mean_value AS other_value
    FROM points AS a JOIN points AS b USING (indicator)
    WHERE round(2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))), 6) <= 50
), overall AS (
    SELECT indicator, count(*) AS n, avg(mean_value) AS m, stddev_pop(mean_value) AS s
    FROM points GROUP BY ALL
), scored AS (
    SELECT
        indicator, municipality_code, k AS near_count, local_mean,
        CASE WHEN k < n AND s >= 1e-6 THEN (local_mean - m) / s * sqrt(k * (n - 1) / (n - k)) END
            AS z_score
    FROM (
        SELECT indicator, municipality_code, count(*) AS k, avg(other_value) AS local_mean
        FROM near GROUP BY ALL
    ) JOIN overall USING (indicator)
), reached (indicator, other, origin) AS (
    SELECT indicator, municipality_code, municipality_code FROM scored WHERE z_score >= 1.96
    UNION
    SELECT indicator, municipality_code, origin
    FROM reached JOIN near USING (indicator, other) JOIN scored USING (indicator, municipality_code)
    WHERE z_score >= 1.96 AND municipality_code > origin
), regions AS (
    SELECT indicator, other AS municipality_code, min(origin) AS region_id FROM reached GROUP BY ALL
)
SELECT indicator, municipality_code, mean_value, near_count, local_mean, z_score, region_id
FROM points JOIN scored USING (indicator, municipality_code)
LEFT JOIN regions USING (indicator, municipality_code)
