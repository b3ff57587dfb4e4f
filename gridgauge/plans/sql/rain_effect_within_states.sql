-- Each indicator against rain within a state, with each month as one point.
SELECT
    state, indicator,
    count(*) AS month_count,
    nullif(corr(figure, rain), 'NaN') AS correlation,
    100 * nullif(regr_slope(figure, rain), 'NaN') AS change_per_100_mm
FROM state_month_figures
WHERE indicator <> 'NumCon' AND rain IS NOT NULL
GROUP BY ALL
