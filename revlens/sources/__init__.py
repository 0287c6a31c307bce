"""Readers: exported tables, report profiles and CSV files."""
