-- The outage table of the default year.
SELECT * FROM outages_of_all_years WHERE year = 2025
