-- Each municipality with the mean duration and frequency of its sets.
WITH means AS (
    SELECT
        municipality_code,
        avg(value) FILTER (indicator = 'DEC') AS mean_dec,
        avg(value) FILTER (indicator = 'FEC') AS mean_fec
    FROM (SELECT DISTINCT municipality_code, indicator, set_id, month, value FROM outage_table)
    GROUP BY ALL
), facts AS (
    SELECT
        municipality_code,
        max(municipality_name) AS municipality_name,
        max(population) AS population,
        count(DISTINCT set_id) AS set_count
    FROM outage_table GROUP BY ALL
)
SELECT *, CASE WHEN mean_fec > 0 THEN mean_dec / mean_fec END AS hours_per_outage
FROM facts JOIN means USING (municipality_code)
