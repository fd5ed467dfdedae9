"""Readers that turn stored tables and exports into typed DataFrames."""
