-- Each set's slope of log(1 + DEC) on the year, once both are centred within the calendar month.
WITH centred AS (
    SELECT
        set_id, month,
        year - avg(year) OVER same_month AS x,
        ln(1 + value) - avg(ln(1 + value)) OVER same_month AS y
    FROM current_indicator_values WHERE indicator = 'DEC' AND value >= 0
    WINDOW same_month AS (PARTITION BY set_id, month)
), slopes AS (
    SELECT
        set_id,
        count(*) AS month_count,
        count(*) - count(DISTINCT month) - 1 AS freedom,
        sum(x * y) / sum(x * x) AS slope
    FROM centred GROUP BY set_id HAVING freedom >= 10
), fits AS (
    SELECT
        set_id, month_count, slope,
        2 * sqrt(sum((y - slope * x) ** 2) / min(freedom) / sum(x * x)) AS margin
    FROM centred JOIN slopes USING (set_id) GROUP BY ALL
)
SELECT
    set_id, month_count,
    exp(slope) AS yearly_factor,
    exp(slope - margin) AS lower_factor,
    exp(slope + margin) AS upper_factor,
    CASE
        WHEN round(slope - margin, 6) > 0 THEN 'worsening'
        WHEN round(slope + margin, 6) < 0 THEN 'improving'
        ELSE 'unclear'
    END AS trend
FROM fits
