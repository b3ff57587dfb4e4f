-- Monthly totals per station in the default year.
SELECT * FROM station_months_of_all_years WHERE year = 2025
