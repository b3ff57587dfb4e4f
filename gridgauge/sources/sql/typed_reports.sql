-- Every indicator row, cleaned and typed, beside the row as given.
SELECT
    given,
    cleaned(given.set_id) AS set_id,
    cleaned(given.set_name) AS set_name,
    cleaned(given.utility) AS utility,
    cleaned(indicator_code) AS indicator,
    whole_number(year_text) AS year,
    whole_number(month_text) AS month,
    grouped_number(value_text) AS value,
    dashed_date(published_text) AS published_on
FROM indicator_rows AS given
