-- The readings in the folder of the default year.
SELECT * EXCLUDE (folder_year) FROM readings_of_all_years WHERE folder_year = 2025
