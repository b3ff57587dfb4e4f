-- Duration by size class of municipality.
SELECT
    CAST(list_max([s FOR s IN [0, 5000, 20000, 100000, 500000] IF s <= population]) AS BIGINT)
        AS band_start,
    count(*) AS municipality_count,
    sum(population) AS total_population,
    avg(p.mean_dec) AS mean_dec,
    median(p.mean_dec) AS median_dec
FROM municipality_outage_profile AS p
WHERE population >= 0 AND p.mean_dec IS NOT NULL
GROUP BY band_start
