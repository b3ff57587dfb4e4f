-- Frequency against rain, with each state as one point.
SELECT
    *,
    count(*) OVER () AS state_count,
    nullif(corr(mean_fec, mean_rain_mm) OVER (), 'NaN') AS correlation,
    nullif(regr_slope(mean_fec, mean_rain_mm) OVER (), 'NaN') AS slope
FROM (
    SELECT state, count(*) AS month_count, avg(rain) AS mean_rain_mm, avg(figure) AS mean_fec
    FROM state_month_figures WHERE indicator = 'FEC' AND rain IS NOT NULL GROUP BY state
)
