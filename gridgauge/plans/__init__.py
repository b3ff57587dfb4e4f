"""Batch jobs: the outage table, its audits, and the analyses built on the same sources."""
