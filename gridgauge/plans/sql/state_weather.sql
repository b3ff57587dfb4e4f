-- Monthly weather per state in the default year.
SELECT * FROM state_weather_of_all_years WHERE year = 2025
