-- Each observation's squared step from the mean of one level to that of the next, summed by level.
WITH observations AS (
    SELECT indicator, state, utility, set_id, month, ln(1 + value) AS y
    FROM current_indicator_values JOIN set_states USING (set_id)
    WHERE year = 2025 AND indicator IN ('DEC', 'FEC') AND utility IS NOT NULL AND value >= 0
), nested AS (
    SELECT *, [
        avg(y) OVER (PARTITION BY indicator),
        avg(y) OVER (PARTITION BY indicator, state),
        avg(y) OVER (PARTITION BY indicator, state, utility),
        avg(y) OVER (PARTITION BY indicator, state, utility, set_id),
        y
    ] AS means
    FROM observations
), levels AS (
    SELECT
        indicator,
        ['state', 'utility', 'set', 'month'][depth] AS level,
        count(DISTINCT [state, utility, set_id, CAST(month AS VARCHAR)][:depth]) AS group_count,
        sum((means[depth + 1] - means[depth]) ** 2) AS sum_of_squares,
        max(y) > min(y) AS varies
    FROM nested, range(1, 5) AS depths (depth) GROUP BY indicator, depth
)
SELECT
    indicator, level, group_count, sum_of_squares,
    CASE WHEN varies THEN sum_of_squares / sum(sum_of_squares) OVER (PARTITION BY indicator) END
        AS share
FROM levels
