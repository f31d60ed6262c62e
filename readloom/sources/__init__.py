"""Readers that load stored tables and text formats into typed DataFrames."""
