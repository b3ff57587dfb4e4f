-- The reports in scope for the default year.
SELECT * FROM indicators_of_all_years WHERE year = 2025
