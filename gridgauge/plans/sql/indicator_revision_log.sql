-- The publication days that changed a value.
WITH days AS (
    SELECT set_id, indicator, year, month, published_on, max(value) AS new_value
    FROM valid_reports WHERE published_on IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT
        *,
        lag(published_on) OVER history AS previous_published_on,
        lag(new_value) OVER history AS old_value
    FROM days
    WINDOW history AS (PARTITION BY set_id, indicator, year, month ORDER BY published_on)
)
SELECT
    set_id, indicator, year, month,
    row_number() OVER (PARTITION BY set_id, indicator, year, month ORDER BY published_on)
        AS revision,
    published_on, previous_published_on, old_value, new_value
FROM steps WHERE new_value <> old_value
