-- Duration against population, with each municipality as one point.
SELECT
    count(*) AS municipality_count,
    nullif(corr(mean_dec, population), 'NaN') AS correlation,
    nullif(regr_slope(mean_dec, population), 'NaN') AS slope,
    nullif(corr(mean_dec, CASE WHEN population > 0 THEN ln(population) END), 'NaN')
        AS log_correlation
FROM municipality_outage_profile
WHERE population IS NOT NULL AND mean_dec IS NOT NULL
