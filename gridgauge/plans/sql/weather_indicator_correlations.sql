-- Each indicator against each weather measure, in the same month and a month later.
WITH combinations AS (
    SELECT *, unnest([0, 1]) AS lag_months
    FROM (
        SELECT *, unnest(['mean_rain_mm', 'max_gust_ms', 'heavy_rain_hours']) AS measure
        FROM (SELECT unnest(['DEC', 'FEC', 'DECXN', 'FECXN']) AS indicator)
    )
), pairs AS (
    SELECT
        c.*,
        figure,
        CASE measure
            WHEN 'mean_rain_mm' THEN mean_rain_mm
            WHEN 'max_gust_ms' THEN max_gust_ms
            ELSE heavy_rain_hours
        END AS amount
    FROM combinations AS c
    LEFT JOIN state_month_figures AS f USING (indicator)
    LEFT JOIN state_weather AS w ON w.state = f.state AND w.month = f.month - lag_months
)
SELECT
    indicator, measure, lag_months,
    count(amount) AS pair_count,
    nullif(corr(figure, amount), 'NaN') AS correlation
FROM pairs GROUP BY ALL
