-- Three or more months in a row above that month's ninetieth percentile of duration.
WITH bad AS (
    SELECT set_id, year, month, value
    FROM current_indicator_values
    WHERE indicator = 'DEC'
    QUALIFY value > quantile_disc(value, 0.9) OVER (PARTITION BY year, month)
), marked AS (
    SELECT
        *,
        12 * year + month - row_number() OVER (PARTITION BY set_id ORDER BY year, month) AS run
    FROM bad
)
SELECT
    set_id,
    min(make_date(year, month, 1)) AS first_month,
    max(make_date(year, month, 1)) AS last_month,
    count(*) AS month_count,
    sum(value) AS dec_total
FROM marked GROUP BY set_id, run HAVING count(*) >= 3
