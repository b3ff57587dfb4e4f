"""Generic distributed operators, independent of the outage domain."""
