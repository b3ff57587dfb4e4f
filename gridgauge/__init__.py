"""Power-outage analytics on PySpark: where outages are most frequent or longest, and why.

A *set* is a subdivision of a utility's service area. Each month it reports DEC (outage hours per
consumer), FEC (outages per consumer), DECXN and FECXN (the same metrics for external, unplanned
causes) and NumCon (its number of consumers).
"""

__version__ = "0.1.0"
