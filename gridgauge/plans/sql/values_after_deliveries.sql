-- The values in force once the deliveries count too, compared with those before.
WITH stored AS (
    SELECT * EXCLUDE (report_count) FROM current_indicator_values
), winners AS (
    SELECT * FROM (
        SELECT * FROM stored
        UNION ALL BY NAME
        SELECT * EXCLUDE (file_path) FROM delivered_reports
        WHERE set_id IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL
          AND year BETWEEN 2020 AND 2029 AND month BETWEEN 1 AND 12
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY set_id, indicator, year, month ORDER BY
        published_on DESC NULLS LAST, value DESC, utility DESC NULLS LAST, set_name DESC NULLS LAST)
)
SELECT
    winners.*,
    CASE
        WHEN stored.value IS NULL THEN 'inserted'
        WHEN winners IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners LEFT JOIN stored USING (set_id, indicator, year, month)
