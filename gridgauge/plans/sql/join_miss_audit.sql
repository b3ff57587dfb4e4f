-- The rows of the outage table whose lookups found nothing.
SELECT
    count(*) AS row_count,
    count(*) - count(municipality_code) AS without_municipality,
    count(*) - count(population) AS without_population,
    count(*) - count(mean_rain_mm) AS without_weather
FROM outage_table
