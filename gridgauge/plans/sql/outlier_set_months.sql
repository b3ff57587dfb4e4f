-- The months whose robust score within their series exceeds 3.5 either way.
WITH centred AS (
    SELECT set_id, indicator, year, month, value, median(value) OVER series AS median_value
    FROM current_indicator_values
    WHERE indicator IN ('DEC', 'FEC')
    WINDOW series AS (PARTITION BY set_id, indicator)
    QUALIFY count(*) OVER series >= 12
), scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY set_id, indicator) AS deviation
    FROM centred
)
SELECT *, (value - median_value) / nullif(1.4826 * deviation, 0) AS score
FROM scaled WHERE deviation >= 0.000001 AND abs(score) > 3.5
