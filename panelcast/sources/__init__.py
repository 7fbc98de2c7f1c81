"""Readers for order data sources: Parquet tables, CSV exports and the warehouse."""
