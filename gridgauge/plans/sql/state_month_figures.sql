-- Each indicator's mean per state and month.
SELECT indicator, state, month, mean_rain_mm AS rain, avg(value) AS figure
FROM state_values GROUP BY ALL
