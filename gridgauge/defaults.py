"""Default parameters shared across jobs."""

YEAR = 2025

# The decade covered by one indicator file. Reports outside this range are malformed.
REPORT_YEARS = range(2020, 2030)

# Indicator codes in scope: frequency, duration, their external-cause variants, and consumer count.
INDICATORS = ("FEC", "DEC", "FECXN", "DECXN", "NumCon")
OUTAGE_INDICATORS = ("DEC", "FEC", "DECXN", "FECXN")

# Minimum hourly rainfall that counts as heavy rain.
HEAVY_RAIN_MM = 10.0
