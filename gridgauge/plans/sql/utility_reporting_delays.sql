-- The days from the end of a month to the first publication of each figure.
WITH figures AS (
    SELECT
        first(utility ORDER BY published_on, utility) FILTER (utility IS NOT NULL) AS utility,
        year,
        min(published_on - last_day(make_date(year, month, 1))) AS delay,
        count(DISTINCT value) AS versions
    FROM valid_reports
    WHERE indicator IN ('FEC', 'DEC', 'FECXN', 'DECXN', 'NumCon')
      AND published_on IS NOT NULL
    GROUP BY set_id, indicator, year, month
)
SELECT
    utility, year,
    count(*) AS figure_count,
    avg(delay) AS mean_delay_days,
    CAST(max(delay) AS INTEGER) AS max_delay_days,
    count(*) FILTER (delay > 31) AS late_figures,
    count(*) FILTER (versions > 1) AS changed_figures
FROM figures WHERE utility IS NOT NULL GROUP BY ALL
