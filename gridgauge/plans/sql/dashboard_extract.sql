-- The outage table by indicator at four levels of state and month.
WITH levelled AS (
    SELECT
        level, indicator, set_id, municipality_code, value,
        o.month AS own_month,
        CASE WHEN level LIKE 'state%' THEN o.state END AS state,
        CASE WHEN level LIKE '%month' THEN o.month END AS month
    FROM (
        SELECT *, unnest(['state_month', 'state', 'month', 'all']) AS level FROM outage_table
    ) AS o
    WHERE o.state IS NOT NULL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY level, indicator, state, set_id, own_month, value) AS nth
    FROM levelled
)
SELECT
    level, indicator, state, month,
    count(*) AS row_count,
    count(DISTINCT set_id) AS set_count,
    count(DISTINCT municipality_code) AS municipality_count,
    avg(value) FILTER (nth = 1) AS mean_value
FROM numbered GROUP BY ALL
