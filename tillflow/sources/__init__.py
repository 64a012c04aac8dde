"""Definitions of the shop's data sources, and readers that load them into typed DataFrames."""
