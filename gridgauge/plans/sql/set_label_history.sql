-- The runs of equal folded labels in each set's DEC reports.
WITH labelled AS (
    SELECT
        set_id,
        make_date(year, month, 1) AS first_day,
        folded(set_name) AS folded_name,
        folded(utility) AS folded_utility
    FROM current_indicator_values WHERE indicator = 'DEC'
), marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY set_id ORDER BY first_day)
        - row_number() OVER (PARTITION BY set_id, folded_name, folded_utility ORDER BY first_day)
            AS run
    FROM labelled WHERE folded_name <> '' AND folded_utility <> ''
), versions AS (
    SELECT
        set_id, folded_name, folded_utility, run,
        min(first_day) AS valid_from,
        count(*) AS month_count
    FROM marked GROUP BY ALL
)
SELECT
    set_id,
    row_number() OVER in_turn AS version,
    folded_name, folded_utility, valid_from,
    lead(valid_from) OVER in_turn AS valid_to,
    month_count
FROM versions
WINDOW in_turn AS (PARTITION BY set_id ORDER BY valid_from)
