"""Readers for source tables and writers for results, persisted tables and intermediate data."""
