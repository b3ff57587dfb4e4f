"""Readers that parse raw source files or landed tables into typed DataFrames."""
